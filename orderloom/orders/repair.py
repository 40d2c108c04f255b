"""Repair and revalidate quarantined rows with recoverable errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.parsing import fits, parse_json_object, parse_month_first_time
from orderloom.operators.rescue import RAW_LINE_KEY
from orderloom.orders.cleaning import with_derived_fields
from orderloom.orders.schema import RAW_COLUMNS
from orderloom.orders.validation import rejected_rows, with_rejection_reason


def build_quarantine_rows(clean_df: DataFrame) -> DataFrame:
    """Return the rejected rows to quarantine, with an ``original_reason`` that repairs preserve."""
    return rejected_rows(clean_df).withColumn(
        "original_reason", F.col("rejection_reason")
    )


def repair_rejected(rejected_df: DataFrame) -> DataFrame:
    """Repair and revalidate the output of ``build_quarantine_rows``.

    Rescued data is cleared if it only contains extra columns, since no event field was lost.
    Unparsed invoice timestamps are retried in ISO format or with seconds. ``rejection_reason``
    is recomputed and is null for rows that are now valid.
    """
    data_loss_keys = F.lit([RAW_LINE_KEY, *RAW_COLUMNS])
    rescued_keys = F.map_keys(parse_json_object(F.col("rescued_data")))
    rescued_data = F.when(
        ~F.arrays_overlap(rescued_keys, data_loss_keys), None
    ).otherwise(F.col("rescued_data"))

    raw_date = F.col("invoice_date_raw")
    is_iso = fits(raw_date, "timestamp_ntz") & ~raw_date.contains(".")
    invoice_ts = F.coalesce(
        "invoice_timestamp",
        F.when(is_iso, raw_date.try_cast("timestamp_ntz")),
        parse_month_first_time(raw_date, seconds=True),
    )
    return (
        rejected_df.withColumns(
            {"rescued_data": rescued_data, "invoice_timestamp": invoice_ts}
        )
        .transform(with_derived_fields)
        .transform(with_rejection_reason)
    )
