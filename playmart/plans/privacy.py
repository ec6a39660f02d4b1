"""Erasing listeners from the stored warehouse while keeping what they played."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import scratch_path
from playmart.warehouse import Warehouse

#: Per stored table its listener column and the fields that tell who a listener is.
PERSONAL_FIELDS = {
    "stg_events": ("userId", ["userId", "firstName", "lastName", "gender", "location", "registration", "userAgent"]),
    "songplays": ("user_id", ["user_id", "location", "user_agent"]),
}


def erase_listeners(warehouse: Warehouse, listeners: DataFrame) -> None:
    """Take the listeners in ``user_id`` out of the stored tables.

    Their ``users`` rows go; their plays and events stay, with the personal
    fields empty. Each table's new version becomes current before the old one
    is deleted, so a stopped run can be repeated. Versions that another
    session wrote are not deleted here: ``Warehouse.versions`` lists them for
    whoever runs the warehouse.
    """
    # The list may come from the very tables that are about to change.
    path = scratch_path(warehouse.spark, "erased-listeners")
    (listeners.where("user_id IS NOT NULL").select(F.col("user_id").cast("bigint").alias("_erased")).distinct()
     .write.parquet(path))
    erased = warehouse.spark.read.parquet(path)
    users = warehouse.table("users")
    warehouse.replace(users.join(erased, users["user_id"] == erased["_erased"], "left_anti"), "users",
                      bucket_by="user_id", sort_by=["first_name"])
    for name, (key, fields) in PERSONAL_FIELDS.items():
        stored = warehouse.table(name)
        marked = stored.join(erased, stored[key] == erased["_erased"], "left")
        warehouse.replace(marked.select(*[
            F.when(F.col("_erased").isNull(), F.col(column)).alias(column) if column in fields else column
            for column in stored.columns]), name)
    for name in ["users", *PERSONAL_FIELDS]:
        warehouse.remove_superseded(name)
