"""Build a call list with one row per user, and a control group, from the daily risk report."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast import files
from renewcast.functions.numbers import null_as_false
from renewcast.functions.times import timestamp_ntz_literal
from renewcast.model.classifier import CANCEL_THRESHOLD
from renewcast.operators.sampling import uniform
from renewcast.operators.sequences import with_row_number
from renewcast.plans.run_folder import store
from renewcast.runtime import materialize, run_concurrently
from renewcast.settings import OutreachRules
from renewcast.sources.csv_files import csv_writer
from renewcast.sources.tables import PERIOD_ID, Tables

CALL, CONTROL = "call", "control"


def build_worklist(
    report: DataFrame, tables: Tables, as_of: datetime, rules: OutreachRules
) -> DataFrame:
    """Assign an outreach action to each user with a reported subscription not yet cancelled.

    Each user is represented by their highest-risk subscription. ``action`` is the first match among
    ``recently_contacted`` (about any of their subscriptions), ``low_risk``, ``control`` and
    ``call``. ``position`` ranks the calls by descending risk.
    """
    period_users = tables.periods.select(PERIOD_ID, "user_id")
    riskiest_period_id = F.min_by(PERIOD_ID, F.struct(-F.col("cancel_prob"), PERIOD_ID))
    user_risk = (
        report.filter(
            ~null_as_false(F.col("cancelled_at") <= timestamp_ntz_literal(as_of))
        )
        .join(period_users, PERIOD_ID)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("reported_periods"),
            riskiest_period_id.alias(PERIOD_ID),
            F.max("cancel_prob").alias("cancel_prob"),
        )
    )
    contacts = (
        tables["outreach_contacts"]
        .filter(F.col("contacted_at") <= timestamp_ntz_literal(as_of))
        .groupBy(PERIOD_ID)
        .agg(F.max("contacted_at").alias("contacted_at"))
        .join(period_users, PERIOD_ID)
        .groupBy("user_id")
        .agg(F.max("contacted_at").alias("last_contacted_at"))
    )
    cooldown_cutoff = timestamp_ntz_literal(as_of - timedelta(days=rules.rest_days))
    action = (
        F.when(F.col("last_contacted_at") > cooldown_cutoff, "recently_contacted")
        .when(F.col("cancel_prob") < CANCEL_THRESHOLD, "low_risk")
        .when(uniform("user_id", rules.seed, CONTROL) < rules.control_share, CONTROL)
        .otherwise(CALL)
    )
    users = materialize(
        user_risk.join(contacts, "user_id", "left").withColumn("action", action)
    )
    is_call = F.col("action") == CALL
    calls = with_row_number(
        users.filter(is_call), [F.desc("cancel_prob"), "user_id"], "position"
    )
    return calls.unionByName(users.filter(~is_call), allowMissingColumns=True)


def publish_worklist(
    report: DataFrame,
    tables: Tables,
    folder: str,
    as_of: datetime,
    rules: OutreachRules = OutreachRules(),
) -> DataFrame:
    """Write the day's call list and control group, and return the :func:`build_worklist` result.

    Calls are written to ``calls`` as CSV. The control group goes to ``control`` so that staff don't
    see it. Both are partitioned by date, and rerunning a day overwrites only that day's partitions.
    """
    users = build_worklist(report, tables, as_of, rules)
    call_dir, control_dir = (
        files.partition_path(files.join(folder, name), as_of=str(as_of.date()))
        for name in ("calls", "control")
    )
    run_concurrently(
        tables.spark,
        lambda: csv_writer(
            users.filter(F.col("action") == CALL).orderBy("position")
        ).save(call_dir),
        lambda: store(
            users.filter(F.col("action") == CONTROL).drop("position"), control_dir
        ),
    )
    return users
