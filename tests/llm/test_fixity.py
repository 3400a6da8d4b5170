"""Damage put into a small archive is located exactly; pages are made up for the test."""

from riverbed.llm import fixity

SCHEMA = "page_id long, url string, html string, digest string"


def test_damage_is_located(spark):
    pages = [(i, f"http://x.org/{i}", "<p>" + "text " * (i * 37 % 900) + "</p>", "x") for i in range(800)]
    pages += [(900, None, None, None), (901, "", "", ""), (902, "u", "y" * 3_000_000, ""), (None, "n", "n", "n"), (903, "same", "same", ""), (903, "same", "same", "")]
    copy = [(i, u, h[:5] + "#" + h[6:] if i in (17, 18, 500) else h, d) for i, u, h, d in pages if i != 903]
    df, other = (spark.createDataFrame(rows, SCHEMA) for rows in (pages, copy))
    index = fixity.archive_index(df, 3)
    assert fixity.locate_damage(index, fixity.archive_index(df, 3)).count() == 0
    got = sorted((r.page_id, r.damage) for r in fixity.locate_damage(index, fixity.archive_index(other, 3)).collect())
    assert got == [(17, "changed"), (18, "changed"), (500, "changed"), (903, "missing"), (903, "missing")]
    empty = fixity.archive_index(df.limit(0), fixity.archive_files(df.limit(0)))
    assert fixity.locate_damage(empty, empty).count() == 0


def test_records_behind_a_gap_are_only_shifted(spark):
    pages = [(i, f"http://x.org/{i}", "text " * (i * 37 % 900), "x") for i in range(400)]
    copy = [(i, u, h + "more" if i == 200 else h, d) for i, u, h, d in pages if i != 50] + [(300, "added", "", "")]
    index, other = (fixity.archive_index(spark.createDataFrame(rows, SCHEMA), 1) for rows in (pages, copy))
    rows = fixity.locate_damage(index, other).collect()
    assert sorted((r.page_id, r.damage) for r in rows if r.damage != "shifted") == [(50, "missing"), (200, "changed"), (300, "extra")]
    at = {r.page_id: r.offset for r in index.collect()}
    shifted = {r.page_id: r.offset for r in rows if r.damage == "shifted"}
    assert set(range(51, 400)) - {200, 300} <= set(shifted) <= set(range(51, 400)) - {200}
    assert all(at[i] == offset for i, offset in shifted.items())
