"""Normalization of the product catalog into entity tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.functions.columns import union_all
from martwright.operators.core import Entity, normalize
from martwright.plans.job import job
from martwright.sources.tables import Sources
from martwright.storage.warehouse import Warehouse

CATALOG_ENTITIES = {
    "product": Entity("product_id", ("product_name", "category_id")),
    "category": Entity("category_id", ("category_name", "department_id")),
    "department": Entity("department_id", ("department_name",)),
}


@job(
    "entity string, entity_id bigint, entity_name string, parent_id bigint, source_rows bigint, accepted boolean",
    key="entity, entity_id, entity_name, parent_id",
)
def normalize_catalog(
    spark: SparkSession, source_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Split the denormalized catalog into the ``product``, ``category`` and ``department`` tables.

    If an ID has conflicting names or parents, all its variants are quarantined in ``catalog_conflicts``.
    Returns every variant of every entity, with an ``accepted`` flag.
    """
    entities = normalize(
        Sources(spark, source_dir).read("product_catalog"), CATALOG_ENTITIES
    )
    conflicts = union_all(
        _to_common_schema(name, table.rejects) for name, table in entities.items()
    )
    stored = Warehouse(spark, warehouse).store_all(
        {
            **{name: table.rows for name, table in entities.items()},
            "catalog_conflicts": conflicts,
        }
    )
    accepted = union_all(
        _to_common_schema(name, stored[name]) for name in entities
    ).withColumn("accepted", lit(True))
    return accepted.unionByName(
        stored["catalog_conflicts"].withColumn("accepted", lit(False))
    )


def _to_common_schema(entity_type: str, df: DataFrame) -> DataFrame:
    """Rename an entity's columns to the common schema and tag each row with the entity type."""
    entity = CATALOG_ENTITIES[entity_type]
    column_mapping = dict(
        zip((entity.key, *entity.attributes), ("entity_id", "entity_name", "parent_id"))
    )
    return df.withColumnsRenamed(column_mapping).withColumn("entity", lit(entity_type))
