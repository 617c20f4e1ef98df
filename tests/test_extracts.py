"""CSV extracts against Python's own CSV reader and plain loops."""

import csv
import datetime as dt
import io
from collections import defaultdict

import pytest

from sparkprep.plans import extracts
from sparkprep.sources import csv_files
from sparkprep.sources.csv_files import MISSING, read_csv_files

HEADER = "year,Name,pop_0_14,pop_15_64,pop_65_plus,continent,income_group,notes"


def table(spark, folder, files):
    rows = [(path, dt.datetime(2026, 3, day), len(content), bytearray(content)) for path, day, content in files]
    spark.createDataFrame(rows, "path string, modified_at timestamp, length long, content binary").write.parquet(
        f"{folder}/population_csv_files.parquet")


# Files made up for the test, most of them damaged on purpose.
FILES = {
    "bom.csv": b'\xef\xbb\xbfa,Name,b\r\n1,"x, ""y""\r\nz",3\r\n\r\n4,NA\r\n',
    "short.csv": b"Name,country\n,\nq\n n/a ,n/a",
    "quote.csv": b'a,b\n1,"open\n2,3\n',
    "wide.csv": b"a,b\n1,2\n1,2,3\n",
    "latin.csv": b"a,b\n\xe9,2\n",
    "empty.csv": b"\n\r\n",
    "nothing.csv": b"",
    "header.csv": b'"a",b',
    "inch.csv": b'a,b\n5" pipe,"6"" pipe"\n\n"",x\ry\n',
}


@pytest.mark.parametrize("block", [1_000_000, 1])
def test_files_with_their_own_headers(spark, monkeypatch, block):
    monkeypatch.setattr(csv_files, "BLOCK_CHARS", block)
    files = spark.createDataFrame([(p, bytearray(c)) for p, c in FILES.items()], "path string, content binary")
    rows, rejected = read_csv_files(files, {"who": ["country", "Name"], "a": ["a"], "b": ["b"], "error": ["none"]})
    assert sorted(map(tuple, rejected.collect())) == [
        ("empty.csv", "no header"), ("latin.csv", "not UTF-8"), ("nothing.csv", "no header"), ("quote.csv", "a quote is not closed"),
        ("wide.csv", "a record has more cells than the header")]
    assert sorted(map(tuple, rows.collect())) == [
        ("bom.csv", 1, 'x, "y"\r\nz', "1", "3", None), ("bom.csv", 2, None, "4", None, None),
        ("inch.csv", 1, None, '5" pipe', '6" pipe', None), ("inch.csv", 2, None, None, "x\ry", None),
        ("short.csv", 1, None, None, None, None), ("short.csv", 2, None, None, None, None), ("short.csv", 3, None, None, None, None)]


def test_given_extracts_equal_pythons_reader(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r.path, r.record_no): r for r in extracts.population_csv_ingest(spark, folder).collect()}
    expected = {}
    for r in spark.read.parquet(f"{folder}/population_csv_files.parquet").collect():
        try:
            text = bytes(r.content).decode("utf-8-sig")
            lines = [x for x in csv.reader(io.StringIO(text, newline=""), strict=True) if x]
        except (UnicodeDecodeError, csv.Error):
            continue
        if lines and all(len(x) <= len(lines[0]) for x in lines):
            for n, line in enumerate(lines[1:], 1):
                expected[r.path, n] = {k: None if v in MISSING else v for k, v in zip(lines[0], line)}
    assert found.keys() == expected.keys() and len(found) > 300
    for key, cells in expected.items():
        assert found[key].notes == cells.get("notes") and found[key].continent == cells.get("continent")
        if (cells.get("pop_0_14") or "x").replace(".", "").isdigit():
            assert found[key].pop_0_14 == float(cells["pop_0_14"])


@pytest.fixture()
def merged(spark, scratch):
    files = [
        ("b.csv", 2, "2000,A,10,20,5,Asia,low,\n2000,A,11,,,,,\n2004,A,30,60,25,,,\n2001,,1,1,1,,,\n,A,,,,Europe,,\n2.5,B,1,1,1,,,"),
        ("a.csv", 2, "2000,A,99,21,,Africa,high,\n2004,A,30,61,25,,,\n1990,B,0,0,0,,,\n1991,B,1,2,3,,,"),
        ("c.csv", 1, "2000,A,7,7,7,Old,,\n2005,A,31,62,26,,,\n2030,A,1,1,1,,,\n2000, A,5,,5,,,")]
    table(spark, scratch, [(p, d, f"{HEADER}\n{text}".encode()) for p, d, text in files])
    return scratch


def test_newest_figures_are_merged(spark, merged):
    found = {(r.country, r.year): r for r in extracts.population_current_by_country(spark, merged).collect()}
    line = found["A", 2000]
    assert (line.pop_0_14, line.pop_15_64, line.pop_65_plus, line.total, line.n_rows) == (11, 20, 5, 36, 4)
    assert line.share_0_14 == pytest.approx(1100 / 36) and line.growth_pct is None
    assert found["A", 2005].growth_pct == pytest.approx(100 * (119 / 115 - 1))
    assert found["B", 1990].share_0_14 is None and found["B", 1991].growth_pct is None
    assert found[" A", 2000].total is None and len(found) == 7


def test_revisions_lead_to_the_current_figures(spark, merged):
    history = defaultdict(list)
    for r in extracts.population_revisions(spark, merged).orderBy("revision").collect():
        history[r.country, r.year, r.measure].append(r)
    first = history["A", 2000, "pop_0_14"]
    assert [(r.revision, r.path, r.value, r.previous) for r in first] == [
        (1, "c.csv", 7, None), (2, "a.csv", 99, 7), (3, "b.csv", 11, 99)]
    assert [r.valid_to for r in first] == [r.valid_from for r in first[1:]] + [None]
    assert [r.value for r in history["A", 2004, "pop_0_14"]] == [30]
    for r in extracts.population_current_by_country(spark, merged).collect():
        for c in extracts.AGE_GROUPS:
            revisions = history[r.country, r.year, c]
            assert (revisions[-1].value if revisions else None) == r[c]


def test_regions_add_up_to_the_world(spark, merged):
    rows = extracts.population_by_region(spark, merged).collect()
    world = {r.year: r for r in rows if r.level == "world"}
    assert sorted(world) == [1990, 1991, 2000, 2001, 2002, 2003, 2004, 2005, 2030]
    assert (world[2002].n_estimated, world[2002].pop_0_14, world[2002].pop_15_64) == (1, 20.5, 40)
    assert world[1990].old_age_dependency is None and world[1991].old_age_dependency == 150
    asked = [r for r in rows if r.level == "both" and r.year == 2000]
    assert [(r.continent, r.income_group) for r in asked] == [("Europe", "low")]
    for level in ("continent", "income_group", "both"):
        totals = defaultdict(float)
        for r in rows:
            if r.level == level:
                totals[r.year] += r.total
        assert totals == {y: r.total for y, r in world.items()}


def test_densities_split_by_few_countries(spark, data_root):
    folder = f"{data_root}/sf0.001"
    lines, cells = extracts.population_csv_ingest(spark, folder).toPandas(), extracts.extract_pair_density(spark, folder).toPandas()
    for path, own in lines.groupby("path"):
        few = 1 <= own.country.nunique() <= 12
        counted = own[own.country.notna()] if few else own
        got = cells[(cells.path == path) & (cells.x_col == "pop_0_14")]
        assert got["count"].sum() == counted[["pop_0_14", "pop_15_64"]].dropna().shape[0]
        assert got.country.notna().all() if few else got.country.isna().all()
