"""Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of the delivered citation table, in table order.
TICKET_COLUMNS = (
    "summons_number", "plate_id", "registration_state", "plate_type", "issue_date",
    "violation_code", "vehicle_body_type", "vehicle_make", "issuing_agency",
    "violation_location", "violation_time", "violation_county", "house_number",
    "street_name", "vehicle_color", "vehicle_year", "source_file", "loaded_at",
)

TICKET_SCHEMA = (
    "summons_number bigint, plate_id string, registration_state string, plate_type string, "
    "issue_date string, violation_code string, vehicle_body_type string, vehicle_make string, "
    "issuing_agency string, violation_location string, violation_time string, "
    "violation_county string, house_number string, street_name string, vehicle_color string, "
    "vehicle_year string, source_file string, loaded_at timestamp_ntz"
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered citations, one row per delivered record (copies kept)."""
    return read_table(spark, data_dir, "tickets")


def read_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_amendments")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_csv_lines")


def read_csv_reexports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticket_csv_reexports")
