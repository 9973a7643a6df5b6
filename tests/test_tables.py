import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.operators import tables as T
from quarry.operators.text import filter_documents
from quarry.sources.wiki import extract_wiki_pages, read_xml_records


def test_table_helpers(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 3), (3, "c", 1)], "id int, s string, x int")
    assert T.project_columns(df, {"key": "id", "one": F.lit(1)}).columns == ["key", "one"]
    assert dict(T.cast_columns(df, {"id": "double"}).dtypes)["id"] == "double"
    assert [r.id for r in T.lookup_ids(df, "id", [1, 3]).orderBy("id").collect()] == [1, 3]
    assert [r.x for r in T.fill_nulls(df, 0, ["x"]).orderBy("id").collect()] == [0, 3, 1]
    assert [r.id for r in T.sort_rows(df, [F.desc("id")]).collect()] == [3, 2, 1]
    assert [r.id for r in T.head_rows(df, 2, ["id"]).collect()] == [1, 2]
    assert [r.id for r in T.top_k(T.fill_nulls(df, 3, ["x"]), "x", 2, "id").collect()] == [1, 2]


def test_conform_schema(spark):
    schema = StructType([StructField("id", IntegerType(), False), StructField("name", StringType(), True)])
    ok = spark.createDataFrame([("1", None)], "id string, name string")
    assert T.conform_schema(ok, schema).first() == (1, None)
    bad = spark.createDataFrame([(None, "x")], "id string, name string")
    with pytest.raises(Exception, match="required field id"):
        T.conform_schema(bad, schema).collect()


def test_filter_documents(spark):
    docs = spark.createDataFrame([(1, ["a", "a"]), (2, ["a"]), (3, None)], "offset long, terms array<string>")
    assert [r.offset for r in filter_documents(docs).collect()] == [1]


def test_read_xml_dump(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    path = os.path.join(folder, "dump.xml")
    with open(path, "w", encoding="utf-8") as f:
        # a tiny dump made up for the test: preamble, three pages, trailer
        f.write('<mediawiki>\n  <siteinfo><sitename>x</sitename></siteinfo>\n')
        for i in range(1, 4):
            f.write(f'  <page>\n    <title>T{i}</title>\n    <ns>0</ns>\n    <id>{i}</id>\n'
                    f'    <revision><text xml:space="preserve">Body {i}</text></revision>\n  </page>\n')
        f.write('</mediawiki>\n')
    records = read_xml_records(spark, path)
    pages = sorted((r.page_id, r.title, r.body) for r in extract_wiki_pages(records).collect())
    assert pages == [(1, "T1", "Body 1"), (2, "T2", "Body 2"), (3, "T3", "Body 3")]
    assert records.select("offset").distinct().count() == 3
