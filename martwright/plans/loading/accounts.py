"""Parse and standardize raw account extracts from upstream systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, regexp_replace, translate
from pyspark.sql.types import IntegerType, StructField, StructType

from martwright.functions.columns import union_all
from martwright.functions.text import (
    ISO_DATE,
    lower_ascii,
    parse_as,
    parse_json_object,
    recode,
)
from martwright.operators.load import FAILED_RULES, CleaningRule, standardize
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse

SEGMENTS = ("retail", "trade", "wholesale", "industry", "public")

_SEGMENT_CODES = {
    code: segment for segment in SEGMENTS for code in (segment, segment[0])
}
_EXTRA_SCHEMA = StructType([StructField("terms_days", IntegerType())])


def _parse_credit_limit(text: Column) -> Column:
    """Parse a credit limit, allowing spaces as thousands separators and a comma as the decimal separator."""
    return parse_as(
        translate(text, ", ", "."), r"[0-9]{1,10}(\.[0-9]{1,2})?", "decimal(12,2)"
    )


def _parse_opening_date(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd or dd.MM.yyyy format."""
    iso_text = regexp_replace(
        text, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
    )
    return parse_as(iso_text, ISO_DATE, "date")


ACCOUNT_CLEANING_RULES = {
    "account_name": CleaningRule(
        "account_name", lambda text: regexp_replace(text, " +", " "), required=True
    ),
    "segment": CleaningRule(
        "segment", lambda text: recode(lower_ascii(text), _SEGMENT_CODES)
    ),
    "credit_limit": CleaningRule("credit_limit", _parse_credit_limit),
    "opened_on": CleaningRule("opened_on", _parse_opening_date),
    "terms_days": CleaningRule(
        "extra", lambda text: parse_json_object(text, _EXTRA_SCHEMA), field="terms_days"
    ),
}


@job(
    """account_id bigint, source_system string, extract_date date, account_name string, segment string,
    credit_limit decimal(12,2), opened_on date, terms_days int, failed_rules string""",
    key="account_id, source_system, extract_date",
)
def standardize_accounts(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Parse raw account strings into typed, standardized values.

    Valid rows are written to ``standard_accounts``; invalid rows go to ``rejected_accounts`` with their
    raw values. Returns the union of both tables, with the names of the rules each row failed.
    """
    raw_accounts = Sources(spark, source_dir).distinct(
        "account_extracts", *(rule.source for rule in ACCOUNT_CLEANING_RULES.values())
    )
    accepted, rejects = standardize(raw_accounts, ACCOUNT_CLEANING_RULES)
    stored_dfs = Warehouse(spark, warehouse).store_all(
        {"standard_accounts": accepted, "rejected_accounts": rejects}
    )
    return union_all(stored_dfs.values()).withColumn(
        FAILED_RULES, array_join(FAILED_RULES, ",")
    )
