"""Declared schemas and readers for the raw input tables.

Every reader passes an explicit schema so that a new delivery file can never
silently change column types (no inference at scale, no full-file type scan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandlab.session import table_path

RIDERSHIP_SCHEMA = T.StructType([
    T.StructField("fecha", T.StringType()),
    T.StructField("empresa", T.StringType()),
    T.StructField("linea", T.StringType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("provincia", T.StringType()),
    T.StructField("tipo_transporte", T.StringType()),
    T.StructField("cantidad", T.LongType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
    T.StructField("precip", T.DoubleType()),
    T.StructField("viento", T.DoubleType()),
    T.StructField("is_feriado", T.IntegerType()),
    T.StructField("tipo_feriado", T.StringType()),
    T.StructField("nombre_feriado", T.StringType()),
    T.StructField("recibido_en", T.TimestampType()),
    T.StructField("lote", T.StringType()),
])

FORECAST_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("linea", T.StringType()),
    T.StructField("fecha_desde", T.DateType()),
    T.StructField("fecha_hasta", T.DateType()),
    T.StructField("solicitado_en", T.TimestampType()),
])

SCENARIOS_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("linea", T.StringType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("empresa", T.StringType()),
    T.StructField("fecha", T.DateType()),
    T.StructField("tmax", T.DoubleType()),
    T.StructField("tmin", T.DoubleType()),
    T.StructField("precip", T.DoubleType()),
    T.StructField("viento", T.DoubleType()),
    T.StructField("lag_1", T.DoubleType()),
    T.StructField("lag_7", T.DoubleType()),
    T.StructField("lag_28", T.DoubleType()),
    T.StructField("is_feriado", T.IntegerType()),
    T.StructField("tipo_feriado", T.StringType()),
])

GEOCODER_MUNICIPIOS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("municipio", T.StringType()),
    T.StructField("provincia", T.StringType()),
    T.StructField("consultado_en", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

GEOCODER_PROVINCIAS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("provincia", T.StringType()),
    T.StructField("consultado_en", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

WEATHER_RESPONSES_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("fuente", T.StringType()),
    T.StructField("fecha_desde", T.DateType()),
    T.StructField("fecha_hasta", T.DateType()),
    T.StructField("consultado_en", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

SCHEMAS = {
    "ridership": RIDERSHIP_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "scenarios": SCENARIOS_SCHEMA,
    "geocoder_municipios": GEOCODER_MUNICIPIOS_SCHEMA,
    "geocoder_provincias": GEOCODER_PROVINCIAS_SCHEMA,
    "weather_responses": WEATHER_RESPONSES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (``<data_dir>/<name>.parquet``) with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_ridership(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read delivered ridership files (Parquet or CSV with a header).

    CSV deliveries are read with the declared schema; text columns are kept
    exactly as delivered, including blanks, so cleaning rules stay explicit.
    """
    reader = spark.read.schema(RIDERSHIP_SCHEMA)
    if fmt == "csv":
        return (reader.option("header", True)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .option("mode", "PERMISSIVE")
                .csv(path))
    return reader.format(fmt).load(path)
