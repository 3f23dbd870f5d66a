"""Where jobs find their input tables and put their outputs.

Input tables live in one folder, one Parquet table per name
(``<folder>/payment_messages.parquet`` and so on).  Outputs go to tables a
caller names, or, when none is named, to a fresh database under the shared
checkpoint folder so that every executor can read what another wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskline.session import work_folder
from riskline.sources.tables import create_risk_tables

PAYMENT_MESSAGES = "payment_messages"
SCORED_TRANSACTIONS = "scored_transactions"
ARCHIVED_TRANSACTIONS = "archived_transactions"
USER_DAILY_PROFILES = "user_daily_profiles"
PAYMENT_OUTCOMES = "payment_outcomes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` stored in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def scratch_database(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Create a new database for one run's tables under the checkpoint folder.

    Returns the database name and its root folder.
    """
    root = work_folder(spark, purpose)
    name = f"riskline_{purpose}_{uuid.uuid4().hex[:10]}"
    create_risk_tables(spark, name, root)
    return name, root
