"""Zone-registry CSV files: ';'-separated Latin-1 text with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType([
    T.StructField("AA_ELEICAO", T.IntegerType()),
    T.StructField("CD_PLEITO", T.IntegerType()),
    T.StructField("SG_UF", T.StringType()),
    T.StructField("CD_MUNICIPIO", T.IntegerType()),
    T.StructField("NM_MUNICIPIO", T.StringType()),
    T.StructField("NR_ZONA", T.IntegerType()),
    T.StructField("NR_SECAO", T.IntegerType()),
    T.StructField("NR_LOCAL_VOTACAO", T.IntegerType()),
    T.StructField("NR_URNA_ESPERADA", T.IntegerType()),
    T.StructField("DT_GERACAO", T.StringType()),
])


def read_registry_csv(spark: SparkSession, path: str, schema: T.StructType | None = REGISTRY_SCHEMA) -> DataFrame:
    """Read registry CSV files (a file, folder or pattern).

    With the default schema, columns are typed without a pass over the data
    and the header is checked against the schema by name, so files with
    reordered columns fail instead of being read by position. With
    ``schema=None`` types are inferred (an extra pass; leading zeros lost).
    Malformed values become NULL.
    """
    reader = (spark.read.option("sep", ";").option("header", "true").option("encoding", "ISO-8859-1")
              .option("mode", "PERMISSIVE"))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("enforceSchema", "false").csv(path)
