"""Month-partitioned primary tables and analytical base tables on Apache Spark."""

from monthmill.plans.abt import base_table_build
from monthmill.plans.audiences import audience_build
from monthmill.plans.backfill import resume_backfill
from monthmill.plans.build import TableBuild, build_table
from monthmill.plans.config import model_builds, read_model_file
from monthmill.plans.incremental import refresh_model, roll_table
from monthmill.plans.log import BuildLog
from monthmill.plans.model import build_model
from monthmill.plans.periods import RunDates
from monthmill.plans.queries import OnePass, OnePassSql, SqlTemplate
from monthmill.plans.report import BuildFailed, BuildReport
from monthmill.session import start_session
from monthmill.sources.formats import Storage
from monthmill.tables.recovery import recover_tables
from monthmill.tables.table import Table
from monthmill.tables.warehouse import Warehouse

__all__ = [
    "BuildFailed",
    "BuildLog",
    "BuildReport",
    "OnePass",
    "OnePassSql",
    "RunDates",
    "SqlTemplate",
    "Storage",
    "Table",
    "TableBuild",
    "Warehouse",
    "audience_build",
    "base_table_build",
    "build_model",
    "build_table",
    "model_builds",
    "read_model_file",
    "recover_tables",
    "refresh_model",
    "resume_backfill",
    "roll_table",
    "start_session",
]
