"""Test that a scratch context cleans up only its own temporary directories."""

from pathlib import Path

import pytest

from orderloom.storage.scratch import new_scratch_path, temporary_scratch


def test_temporary_scratch_removes_only_its_own_directories_even_on_error(spark):
    def make_scratch_dir(**options) -> Path:
        scratch_dir = Path(new_scratch_path(spark, "step", **options))
        scratch_dir.mkdir(parents=True)
        (scratch_dir / "rows").touch()
        return scratch_dir

    existing_dir = make_scratch_dir()
    with pytest.raises(ZeroDivisionError), temporary_scratch(spark):
        outer_dir = make_scratch_dir()
        persistent_dir = make_scratch_dir(lasting=True)
        with temporary_scratch(spark):
            inner_dir = make_scratch_dir()
        assert outer_dir.exists() and not inner_dir.exists()
        second_outer_dir = make_scratch_dir()
        raise ZeroDivisionError
    assert not outer_dir.exists() and not second_outer_dir.exists()
    assert (
        existing_dir.exists()
        and persistent_dir.exists()
        and make_scratch_dir().parent == existing_dir.parent
    )
