"""Entity resolution for duplicate accounts that represent the same business."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    regexp_replace,
    struct,
    translate,
    trim,
    unix_date,
    when,
)

from martwright.functions.columns import alias_columns
from martwright.functions.text import lower_ascii, strip_to_null
from martwright.operators.identity import (
    connected_components,
    link_by_shared_values,
    find_pairs_within_two_edits,
)
from martwright.operators.load import latest_per_key
from martwright.operators.skew import broadcast_if_fits, with_group_totals
from martwright.plans.core.accounts import SYSTEM_PRIORITY
from martwright.plans.job import job
from martwright.sources.tables import Sources

MIN_PHONE_DIGITS = 10
MAX_ACCOUNTS_PER_CONTACT = 20


@job(
    "account_id bigint, other_account_id bigint, distance int",
    key="account_id, other_account_id",
)
def match_similar_accounts(
    spark: SparkSession, source_dir: str, system: str = "crm"
) -> DataFrame:
    """Find pairs of accounts in the same city whose latest names have an edit distance of at most two.

    ASCII case, spaces and tabs are ignored in both the name and the city.
    """
    extracts = (
        Sources(spark, source_dir)
        .read("account_extracts")
        .where(col("source_system") == system)
    )
    normalized_columns = [
        strip_to_null(lower_ascii(translate(name, " \t", ""))).alias(name)
        for name in ("account_name", "city")
    ]
    accounts = latest_per_key(
        extracts.select("account_id", "extract_date", *normalized_columns),
        "account_id",
        "extract_date",
    )
    return find_pairs_within_two_edits(
        accounts, "account_id", group="city", text="account_name"
    )


@job("account_id bigint, master_id bigint, member_count bigint", key="account_id")
def merge_duplicate_accounts(
    spark: SparkSession, source_dir: str, most_holders: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Assign one master id to accounts transitively linked by a shared email or phone, across all source systems.

    A contact shared by more than ``most_holders`` accounts is treated as a placeholder and excluded from matching.
    """
    master_ids = resolve_master_ids(
        Sources(spark, source_dir).read("account_extracts"), most_holders
    )
    return with_group_totals(master_ids, "master_id", member_count=count("*"))


@job(
    "master_id bigint, account_name string, email string, phone string, city string, last_seen date",
    key="master_id",
)
def golden_account_records(
    spark: SparkSession, source_dir: str, most_holders: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Build one golden record per master id by applying survivorship rules to its accounts.

    Each attribute takes its latest non-blank value. Emails and phones must also be valid for matching,
    so malformed and placeholder values are excluded. Ties on extract date are broken by source system
    priority, then by lowest account id.
    """
    extracts = Sources(spark, source_dir).read("account_extracts")
    accounts_per_contact = (
        _unpivot_contacts(extracts).distinct().groupBy("kind", "contact").count()
    )
    placeholders = broadcast_if_fits(
        accounts_per_contact.where(col("count") > most_holders).drop("count")
    )
    records = extracts.join(resolve_master_ids(extracts, most_holders), "account_id")
    for kind, contact in _normalize_contacts().items():
        placeholder_values = placeholders.where(col("kind") == kind).selectExpr(
            "contact AS placeholder"
        )
        records = records.join(
            placeholder_values, contact == col("placeholder"), "left"
        )
        is_valid_contact = contact.isNotNull() & col("placeholder").isNull()
        records = records.withColumn(kind, when(is_valid_contact, col(kind))).drop(
            "placeholder"
        )

    source_priority = array_position(
        lit(list(reversed(SYSTEM_PRIORITY))), col("source_system")
    )
    sort_key = struct(
        -unix_date("extract_date"), -source_priority, "account_id", "source_system"
    )
    survivorship_aggs = [
        min_by(
            strip_to_null(name), when(strip_to_null(name).isNotNull(), sort_key)
        ).alias(name)
        for name in ("account_name", "email", "phone", "city")
    ]
    return records.groupBy("master_id").agg(
        *survivorship_aggs, F.max("extract_date").alias("last_seen")
    )


def resolve_master_ids(extracts: DataFrame, most_holders: int) -> DataFrame:
    """Map each ``account_id`` to a ``master_id``: the lowest id in its connected component, or its own if unlinked."""
    edges = link_by_shared_values(
        _unpivot_contacts(extracts), "account_id", ["kind", "contact"], most_holders
    )
    master_ids = connected_components(edges, "account_id", "first_holder").toDF(
        "account_id", "master_id"
    )
    accounts = (
        extracts.select("account_id").distinct().join(master_ids, "account_id", "left")
    )
    return accounts.withColumn("master_id", coalesce("master_id", "account_id"))


def _normalize_contacts() -> dict[str, Column]:
    """Return expressions that normalize email and phone for matching; malformed values become null."""
    digits = regexp_replace("phone", "[^0-9]+", "")
    return {
        "email": when(col("email").contains("@"), lower_ascii(trim("email"))),
        "phone": when(length(digits) >= MIN_PHONE_DIGITS, digits),
    }


def _unpivot_contacts(extracts: DataFrame) -> DataFrame:
    contacts = extracts.select("account_id", *alias_columns(_normalize_contacts()))
    return contacts.unpivot(
        "account_id", ["email", "phone"], "kind", "contact"
    ).dropna()
