"""Record linkage using connected components over shared values.

Records that share a value are linked to one representative rather than pairwise, so the graph size is linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lit,
    nullif,
    posexplode,
    size,
    when,
)

from cupel.functions.text import non_empty
from cupel.operators.components import connected_components
from cupel.operators.decoding import decode_events, is_object
from cupel.operators.dedup import top_per_key
from cupel.operators.joins import join_skewed
from cupel.session import materialize

_DELIVERY_IDS = ("event_id", "message_id", "data_id")


def users_by_shared_address(
    gold: DataFrame, max_users_per_address: int = 10
) -> DataFrame:
    """Group users linked by shared IP addresses. Addresses over the user limit are treated as gateways and ignored."""
    user_events = gold.filter(non_empty("user_id"))
    address_users = (
        user_events.filter(non_empty("ip_address"))
        .select("ip_address", "user_id")
        .distinct()
    )
    # One user over the limit is enough to detect a gateway, so its remaining users are never collected.
    addresses = (
        top_per_key(
            address_users, ["ip_address"], ["user_id"], max_users_per_address + 1
        )
        .groupBy("ip_address")
        .agg(collect_list("user_id").alias("users"))
        .filter(size("users").between(2, max_users_per_address))
    )
    labels = connected_components(
        addresses.select(array_min("users").alias("src"), explode("users").alias("dst"))
    )
    groups = labels.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked = join_skewed(
        labels, groups, ["component"], spread_by=["node"]
    ).withColumnRenamed("node", "user_id")
    return (
        user_events.select("user_id")
        .distinct()
        .join(linked, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def repeated_deliveries(raw: DataFrame) -> DataFrame:
    """Return raw records that share an event id, message id or data id with another, with their duplicate group."""
    records = materialize(
        decode_events(raw, _DELIVERY_IDS)
        .filter(is_object())
        .select("seq", *_DELIVERY_IDS)
    )
    anchored = materialize(
        _with_anchor_seqs(records).withColumn("node", array_min("anchors"))
    )
    # Only records with multiple anchors connect groups, so simple duplicates of an id never enter the graph.
    labels = connected_components(
        anchored.select(col("node").alias("src"), explode("anchors").alias("dst"))
    )
    labelled = join_skewed(anchored, labels, ["node"], spread_by=["seq"], how="left")
    members = materialize(
        labelled.select(
            "seq", "event_id", coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("seq").alias("group_seq"),
        count("*").alias("group_size"),
        count_distinct(nullif("event_id", lit(""))).alias("group_event_ids"),
    )
    return join_skewed(members, groups, ["component"], spread_by=["seq"]).drop(
        "component"
    )


def _with_anchor_seqs(records: DataFrame) -> DataFrame:
    """Return records that share an id, with `anchors` holding the lowest `seq` of each shared id (at most three)."""
    ids = posexplode(array(*_DELIVERY_IDS)).alias("field", "id")
    record_ids = records.select("seq", "event_id", ids).filter(non_empty("id"))
    duplicate_ids = (
        record_ids.groupBy("field", "id")
        .agg(F.min("seq").alias("anchor"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    field_anchors = (
        F.max(when(col("field") == index, col("anchor")))
        for index in range(len(_DELIVERY_IDS))
    )
    matched = join_skewed(record_ids, duplicate_ids, ["field", "id"], spread_by=["seq"])
    return matched.groupBy("seq", "event_id").agg(
        array(*field_anchors).alias("anchors")
    )
