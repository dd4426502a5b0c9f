"""Scalar parsing and path helpers on hand-made values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ballotlens.functions import (
    classify_message, dataset_tag, file_stem, header_value, parse_device_id, parse_timestamp,
    round_from_source, state_from_source,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("27/10/2024 08:00:10", dt.datetime(2024, 10, 27, 8, 0, 10)),
    ("29/02/2024 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("29/02/2023 10:00:00", None),
    ("31/02/2024 08:00:00", None),
    ("31/04/2024 08:00:00", None),
    ("7/10/2024 08:00:10", None),
    ("27/10/2024 25:00:10", None),
    ("27/10/2024 08:60:10", None),
    ("27/10/2024 08:00:60", None),
    ("27/10/2024 08:00:10 ", None),
    (" 27/10/2024 08:00:10", None),
    ("2024-10-27 08:00:10", None),
    ("00/10/2024 08:00:10", None),
    ("27/13/2024 08:00:10", None),
    ("", None),
    (None, None),
])
def test_parse_timestamp(spark, text, expected):
    assert one(spark, parse_timestamp, text) == expected


def test_parse_timestamp_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("27/10/2024 08:00:10",)], "v string")
        epoch = df.select(F.unix_seconds(parse_timestamp("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert epoch == int(dt.datetime(2024, 10, 27, 8, 0, 10, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize("text,expected", [
    ("2001234", 2001234), ("0001234", 1234), ("+12", 12), ("-5", -5), ("2147483647", 2147483647),
    ("2147483648", None), ("12345678901", None), ("12A4567", None), ("2001234.0", None), ("-", None),
    (" 123", None), ("", None), (None, None),
])
def test_parse_device_id(spark, text, expected):
    assert one(spark, parse_device_id, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("Zona Eleitoral: 0007", "0007"), ("Zona Eleitoral: 0008:9", "0008"), ("Zona Eleitoral:0042", "0042"),
    ("Zona Eleitoral:   0042  ", "0042"), ("Zona Eleitoral:\t0042", "0042"), ("Seção Eleitoral:", ""),
])
def test_header_value(spark, text, expected):
    assert one(spark, header_value, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("Turno da UE: 2", "round"), ("Identificação do Modelo de Urna: UE2020", "device_model"),
    ("Município: 15008", "municipality"), ("Zona Eleitoral: 0001", "zone"),
    ("Local de Votação: 1000", "polling_place"), ("Seção Eleitoral: 0001", "section"),
    ("Aguardando digitação do título", "start"), ("O voto do eleitor foi computado", "end"),
    ("O voto do eleitor foi computado ", None), ("o voto do eleitor foi computado", None),
    (" Zona Eleitoral: 1", None), ("Eleitor foi habilitado", None), (None, None),
])
def test_classify_message(spark, text, expected):
    assert one(spark, classify_message, text) == expected


@pytest.mark.parametrize("path,expected", [
    ("landing/logs_urna_2024_2t_SP_d00005.zip", "2024_2t_SP"),
    ("landing/bu_imgbu_logjez_rdv_vscmr_2024_2t_CE.zip", "2024_2t_CE"),
    ("landing/logs_urna_2024_2T_sp_d1.zip", None),
    ("2024_1t_AC/landing/untagged.zip", None),
    ("landing/registro_zonas_1t_CE_d00006.zip", None),
])
def test_dataset_tag(spark, path, expected):
    assert one(spark, dataset_tag, path) == expected


def test_path_helpers(spark):
    df = spark.createDataFrame([("2024_2t_SP/00010001.logjez/logd.dat", "a/b/s001.altjez.bak")], "s string, m string")
    r = df.select(state_from_source("s"), round_from_source("s"), file_stem("m"), file_stem(F.lit("noext"))).first()
    assert tuple(r) == ("SP", "2t", "s001", "noext")
    r = spark.createDataFrame([("dev1/logd.dat",)], "s string").select(
        state_from_source("s"), round_from_source("s")).first()
    assert tuple(r) == (None, None)
