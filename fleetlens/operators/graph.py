"""Connected components of a bipartite entity-key graph by iterative min-label propagation.

Entities (customer ids) are linked through shared keys (a normalized email, a
phone number). Every entity starts labelled with its own id; each round, a key
takes the smallest label among its entities and each entity takes the smallest
label among its keys. After as many rounds as the longest chain needs, every
entity holds the smallest id of its component. Rounds run until no label
changes (no fixed cap). Each round is two partially aggregated shuffles; the
label table is checkpointed to the shared checkpoint folder every round, which
keeps the plan short and lets a round resume after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root


def connected_components(entities: DataFrame, edges: DataFrame, entity: str = "id", key: str = "key") -> DataFrame:
    """Label each entity with the smallest entity id of its component.

    ``entities`` has column ``entity``; ``edges`` has ``entity`` and ``key``.
    Returns ``entity`` and ``component``.
    """
    checkpoint_root(entities.sparkSession)
    edges = edges.select(entity, key).distinct().checkpoint(eager=True)
    labels = entities.select(entity).distinct().withColumn("component", F.col(entity)).checkpoint(eager=True)
    while True:
        key_min = edges.join(labels, entity).groupBy(key).agg(F.min("component").alias("key_min"))
        ent_min = edges.join(key_min, key).groupBy(entity).agg(F.min("key_min").alias("via_key"))
        new = labels.join(ent_min, entity, "left").select(
            entity,
            F.least(F.col("component"), F.coalesce(F.col("via_key"), F.col("component"))).alias("component"),
            (F.col("via_key") < F.col("component")).alias("_moved"),
        )
        new = new.checkpoint(eager=True)
        changed = new.filter(F.col("_moved")).limit(1).count()
        labels = new.drop("_moved")
        if changed == 0:
            return labels
