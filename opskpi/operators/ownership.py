"""Which company owns each item in a snapshot.

An item has no company of its own. It reaches one through the lines that
move it: inbound lines (inventory_item -> inventory -> project) win, outbound
lines (logistics_item -> logistics -> project) are the fallback, and within a
path the line with the largest line id wins.

The choice is one `max` over a struct (priority, line id, company, project)
per (date, item): an ordinary partial aggregate, so a hot item that sits on a
tenth of all lines is combined map-side instead of landing in one task. Repeated
lines never change a `max`, so they stay in. Tasks find their company first: the
lines, far more than the tasks, are then shuffled once.

The joins ask for a merge join. Over many snapshot dates, tasks and projects are
millions of rows in a small compressed file, which Spark would take for a small
table and gather in the driver to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opskpi.operators.tasks import left_lookup
from opskpi.sources.snapshots import Snapshots, project_companies

OWNERSHIP_COLUMNS = ["date", "item_id", "company_id", "project_id", "source"]


def _task_projects(tasks: DataFrame, id_col: str) -> DataFrame:
    """(date, task id, project_id), one row per distinct pair."""
    return (
        tasks.filter(F.col(id_col).isNotNull())
        .select("date", id_col, "project_id")
        .distinct()
    )


def _task_companies(tasks: DataFrame, id_col: str, project: DataFrame) -> DataFrame:
    """(date, task id, project_id, company_id) for tasks that reach a company."""
    companies = project_companies(project).filter(F.col("company_id").isNotNull())
    return _task_projects(tasks, id_col).join(companies.hint("merge"), ["date", "project_id"], "inner").hint("merge")


def inbound_lines(snap: Snapshots) -> DataFrame:
    """Inbound lines that reach a company: (date, item_id, line_id, company_id, project_id)."""
    lines = snap.inventory_item.dropDuplicates(["date", "inventory_item_id"]).select(
        "date", "inventory_item_id", "item_id", "inventory_id"
    )
    tasks = _task_companies(snap.inventory, "inventory_id", snap.project)
    return lines.join(tasks, ["date", "inventory_id"], "inner").select(
        "date", "item_id", F.col("inventory_item_id").alias("line_id"), "company_id", "project_id")


def outbound_lines(snap: Snapshots, reaching_only: bool = True) -> DataFrame:
    """Outbound lines with the company they reach (null allowed unless `reaching_only`)."""
    lines = snap.logistics_item.select("date", "logistics_item_id", "item_id", "logistics_id")
    if reaching_only:
        out = lines.join(_task_companies(snap.logistics, "logistics_id", snap.project), ["date", "logistics_id"], "inner")
    else:
        companies = project_companies(snap.project).hint("merge")
        tasks = left_lookup(_task_projects(snap.logistics, "logistics_id"), companies, ["date", "project_id"], "project_id")
        out = left_lookup(lines, tasks.hint("merge"), ["date", "logistics_id"], "logistics_id")
    return out.select("date", "item_id", F.col("logistics_item_id").alias("line_id"), "company_id", "project_id")


def _choose(inbound: DataFrame, outbound: DataFrame) -> DataFrame:
    candidates = inbound.withColumn("priority", F.lit(1)).unionByName(outbound.withColumn("priority", F.lit(0)))
    best = F.max(F.struct("priority", "line_id", "company_id", "project_id")).alias("best")
    return candidates.groupBy("date", "item_id").agg(best).select(
        "date",
        "item_id",
        F.col("best.company_id").alias("company_id"),
        F.col("best.project_id").alias("project_id"),
        F.when(F.col("best.priority") == 1, F.lit("inbound")).otherwise(F.lit("outbound")).alias("source"),
    )


def item_ownership(snap: Snapshots) -> DataFrame:
    """One owner per (date, item): last inbound line reaching a company, else last such outbound line."""
    return _choose(inbound_lines(snap), outbound_lines(snap, reaching_only=True))


def item_ownership_turnover(snap: Snapshots) -> DataFrame:
    """Turnover's variant: the fallback is the last outbound line even if it reaches no company."""
    return _choose(inbound_lines(snap), outbound_lines(snap, reaching_only=False))
