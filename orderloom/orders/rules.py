"""Data quality rules for each table."""

from dataclasses import replace

from orderloom.operators.expectations import Expectation

# Each rule has a name, used to record its metrics, and a condition that rows must satisfy.
KEY_PRESENT = Expectation("order_line_key_present", "order_line_key IS NOT NULL")
SEQUENCE_PRESENT = Expectation("cdc_sequence_present", "cdc_sequence_ts IS NOT NULL")
VALID_OPERATION = Expectation(
    "valid_cdc_operation", "cdc_operation IN ('UPSERT', 'DELETE')"
)
DATE_PRESENT = Expectation("order_date_present", "order_date IS NOT NULL")
PRICE_NON_NEGATIVE = Expectation("unit_price_non_negative", "unit_price >= 0")
QUANTITY_NON_ZERO = Expectation("quantity_non_zero", "quantity <> 0")
COUNTRY_PRESENT = Expectation("country_present", "trim(country) <> ''")
SALES_NON_NEGATIVE = Expectation("non_negative_sales", "gross_sales_amount >= 0")

CHANGE_RULES = (KEY_PRESENT, SEQUENCE_PRESENT, VALID_OPERATION)
EVENT_RULES = (DATE_PRESENT, PRICE_NON_NEGATIVE, QUANTITY_NON_ZERO)
SALES_RULES = (
    replace(DATE_PRESENT, action="fail"),
    replace(COUNTRY_PRESENT, action="drop"),
    SALES_NON_NEGATIVE,
)
