"""The issuing-agency dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.sources.tables import read_table

# Issuing agency code and name; there is no code 8.
AGENCY_CODES = [
    ("A", "PORT AUTHORITY"),
    ("B", "TRIBOROUGH BRIDGE AND TUNNEL POLICE"),
    ("C", "CON RAIL"),
    ("D", "DEPARTMENT OF BUSINESS SERVICES"),
    ("E", "BOARD OF ESTIMATE"),
    ("F", "FIRE DEPARTMENT"),
    ("G", "TAXI AND LIMOUSINE COMMISSION"),
    ("H", "HOUSING AUTHORITY"),
    ("I", "STATEN ISLAND RAPID TRANSIT POLICE"),
    ("J", "AMTRAK RAILROAD POLICE"),
    ("K", "PARKS DEPARTMENT"),
    ("L", "LONG ISLAND RAILROAD"),
    ("M", "TRANSIT AUTHORITY"),
    ("N", "NYS PARKS POLICE"),
    ("O", "NYS COURT OFFICERS"),
    ("P", "POLICE DEPARTMENT"),
    ("Q", "DEPARTMENT OF CORRECTION"),
    ("R", "NYC TRANSIT AUTHORITY MANAGERS"),
    ("S", "DEPARTMENT OF SANITATION"),
    ("T", "TRAFFIC"),
    ("U", "PARKING CONTROL UNIT"),
    ("V", "DEPARTMENT OF TRANSPORTATION"),
    ("W", "HEALTH DEPARTMENT POLICE"),
    ("X", "OTHER/UNKNOWN AGENCIES"),
    ("Y", "HEALTH AND HOSPITAL CORP. POLICE"),
    ("Z", "METRO NORTH RAILROAD POLICE"),
    ("1", "NYS OFFICE OF MENTAL HEALTH POLICE"),
    ("2", "O M R D D"),
    ("3", "ROOSEVELT ISLAND SECURITY"),
    ("4", "SEA GATE ASSOCIATION POLICE"),
    ("5", "SNUG HARBOR CULTURAL CENTER RANGERS"),
    ("6", "WATERFRONT COMMISSION OF NY HARBOR"),
    ("7", "SUNY MARITIME COLLEGE"),
    ("9", "NYC OFFICE OF THE SHERIFF"),
]

AGENCY_SCHEMA = "issuing_agency string, agency_name string"


def agency_lookup(spark: SparkSession) -> DataFrame:
    """The built-in code-to-name table, for callers without an agency table."""
    return spark.createDataFrame(AGENCY_CODES, AGENCY_SCHEMA)


def read_agency_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agency_codes").select("issuing_agency", "agency_name")
