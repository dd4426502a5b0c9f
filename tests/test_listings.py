"""Resource-list items of hand-written portal pages."""

import pyarrow as pa

from ballotlens.plans import listings as L
from ballotlens.sources.listings import list_items
from tests.helpers import write_table

# Made-up portal pages.
PAGES = [
    (1, """<html><body><ul class="menu"><li><a href="/">Início</a></li></ul>
<ul class="destaque resource-list">
  <li><a href="https://x.invalid/a/logs_urna_2024_2t_SP_d1.zip">Logs &amp; metadados   SP</a></li>
  <li>sem link</li>
  <li><a href="https://x.invalid/a/logs_urna_2024_2t_RJ_d2.zip">RJ</a><ul class="resource-list"><li>detalhe
     1</li><li><a href="https://x.invalid/inner.zip">inner</a></li></ul></li>
  <li><a name="no-href">sem href</a> <a href="https://x.invalid/second.zip">second</a></li>
</ul>
<ul class="resource-list"><li><a href="https://x.invalid/later.zip">later list</a></li></ul>
</body></html>"""),
    (2, "<html><body><ul class='menu'><li>Dados</li></ul><p>nenhuma lista</p></body></html>"),
    (3, '<ul class="resource-list"></ul><ul class="resource-list"><li>ignored</li></ul>'),
    (4, '<ul class="resource-list-old"><li>not the class</li></ul>'
        '<ul class="resource-list"><li><a href="https://x.invalid/arq/registro_zonas_1t_CE_d00006.zip">R</a>'
        '<li><a href="https://x.invalid/arq/logs_urna_2024_2t_SP_d1.zip">again</a></ul>'),
]
SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()),
                    ("fetched_ts", pa.timestamp("us", tz="UTC"))])


def _dir(tmp_path):
    import datetime as dt
    t = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)
    write_table(str(tmp_path), "listing_pages", [(p, f"https://x.invalid/{p}", h, t) for p, h in PAGES], SCHEMA)
    archives = pa.schema([("archive_id", pa.int64()), ("path", pa.string()),
                          ("arrived_ts", pa.timestamp("us", tz="UTC")), ("content", pa.binary())])
    write_table(str(tmp_path), "log_archives", [(1, "landing/logs_urna_2024_2t_SP_d1.zip", t, b"x"),
                                                (2, "landing/logs_urna_2024_1t_AC_d9.zip", t, b"y")], archives)
    return str(tmp_path)


def test_items(spark, tmp_path):
    d = _dir(tmp_path)
    got = sorted((r.page_id, r.position, r.text, r.href) for r in L.listing_resource_items(spark, d).collect())
    assert got == [
        (1, 1, "Logs & metadados SP", "https://x.invalid/a/logs_urna_2024_2t_SP_d1.zip"),
        (1, 2, "sem link", None),
        (1, 3, "RJdetalhe 1inner", "https://x.invalid/a/logs_urna_2024_2t_RJ_d2.zip"),
        (1, 4, "detalhe 1", None),
        (1, 5, "inner", "https://x.invalid/inner.zip"),
        (1, 6, "sem href second", None),
        (4, 1, "R", "https://x.invalid/arq/registro_zonas_1t_CE_d00006.zip"),
        (4, 2, "again", "https://x.invalid/arq/logs_urna_2024_2t_SP_d1.zip"),
    ]


def test_listed_versus_landed(spark, tmp_path):
    d = _dir(tmp_path)
    missing = sorted((r.file, r.status, r.pages) for r in L.listing_missing_archives(spark, d).collect())
    assert missing == [
        ("inner.zip", "listed_not_landed", 1),
        ("logs_urna_2024_1t_AC_d9.zip", "landed_not_listed", 0),
        ("logs_urna_2024_2t_RJ_d2.zip", "listed_not_landed", 1),
        ("registro_zonas_1t_CE_d00006.zip", "listed_not_landed", 1),
    ]
    counts = sorted(((r.dataset or ""), r.listed, r.landed) for r in L.listing_dataset_counts(spark, d).collect())
    assert counts == [("", 2, 0), ("2024_2t_RJ", 1, 0), ("2024_2t_SP", 1, 1)]


def test_ordered_lists_and_odd_markup():
    assert list_items('<ul class="resource-list"><li>A <ol><li>b</li></ol> tail</li></ul><li>after</li>') == [
        (1, "A b tail", None), (2, "b", None)]
    # A section that is not HTML is a comment, and loses no item.
    assert list_items('<ul class="resource-list"><li>A<![odd[ x ]]></li><li>B</li></ul>') == [(1, "A", None), (2, "B", None)]
