"""Features from contract deployments: how new a called contract is and who deployed it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsleuth.operators.history import TS, running_aggregate


def deployed_so_far(calls: DataFrame, made: DataFrame) -> DataFrame:
    """(from_address, block_timestamp, sender_deployed) at each call time of senders that deploy contracts."""
    deployments = made.where(F.col("deployer_address").isNotNull()).select(F.col("deployer_address").alias("from_address"), TS, F.lit(1).cast("bigint").alias("_made"))
    senders = deployments.select("from_address").distinct()
    points = calls.join(senders, "from_address", "left_semi").select("from_address", TS, F.lit(0).cast("bigint").alias("_made"))
    return running_aggregate(deployments.unionByName(points), ["from_address"], sums=[("sender_deployed", "_made")])


def fresh_contract_features(txs: DataFrame, creations: DataFrame, traces: DataFrame) -> DataFrame:
    """One row per distinct transaction with a callee: when the called contract was created and how
    many blocks ago, whether the sender deployed it, how many contracts the sender had deployed by
    then, and whether the transaction failed (null without a root trace).

    Creations later than the transaction do not count.
    """
    calls = txs.dropDuplicates(["hash"]).where(F.col("to_address").isNotNull()).select("hash", "from_address", "to_address", TS, "block_number")
    made = creations.dropDuplicates(["contract_address"])
    called = made.select(F.col("contract_address").alias("to_address"), "deployer_address", F.col(TS).alias("_created"), F.col("block_number").alias("_created_block"))
    roots = traces.where(F.col("trace_address").isNull()).dropDuplicates(["transaction_hash"]).select(F.col("transaction_hash").alias("hash"), (F.col("status") == 0).alias("tx_failed"))
    known = F.col("_created") <= F.col(TS)
    return calls.join(called, "to_address", "left").join(deployed_so_far(calls, made), ["from_address", TS], "left").join(roots, "hash", "left").select(
        "hash",
        F.when(known, F.col("_created")).alias("contract_created"),
        F.when(known, F.col("block_number") - F.col("_created_block")).alias("contract_age_blocks"),
        F.coalesce(known & (F.col("deployer_address") == F.col("from_address")), F.lit(False)).alias("deployed_by_sender"),
        F.coalesce("sender_deployed", F.lit(0)).cast("bigint").alias("sender_deployed"),
        "tx_failed",
    )
