"""Line removal per host, against counts made by hand."""

from __future__ import annotations

from collections import Counter, defaultdict

from tidemart.llm.line_dedup import drop_boilerplate_lines

SCHEMA = "doc_id long, text string, source string, _host string, n_lines string"


def brute(rows, share, least):
    pages, having = Counter(), defaultdict(Counter)
    for _, text, host, *_ in rows:
        pages[host] += 1
        having[host].update({x.strip(" ") for x in (text or "").split("\n")} - {""})
    bad = {h: {x for x, n in c.items() if n >= least and n > share * pages[h]} for h, c in having.items()}
    return {(i, None if t is None else "\n".join(x for x in t.split("\n") if x.strip(" ") not in bad[h]))
            for i, t, h, *_ in rows}


def test_drops_what_a_host_repeats(spark):
    rows = [(i, f"Menu\nstory {i}\n\n  Menu \nend", "a", "x", "y") for i in range(8)]
    rows += [(100 + i, f"Menu\nother {i}" if i < 1 else f"own {i}\ncopy", "b", None, None) for i in range(12)]
    rows += [(200, None, "a", None, None), (201, "", "a", None, None), (202, "Menu", None, None, None),
             (203, "Menu\n" * 5000 + "long", "a", None, None), (204, "two", "c", None, None),
             (205, "two", "c", None, None)]
    rows.append(rows[0])
    got = drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA), max_share=0.3, min_pages=3)
    assert got.columns == ["doc_id", "text", "source", "_host", "n_lines"]
    assert got.count() == len(rows)
    assert {(r.doc_id, r.text) for r in got.collect()} == brute(rows, 0.3, 3)


def test_line_on_about_a_tenth_of_the_pages(spark):
    rows = [(i, ("Footer\n" if i < n else "") + ("Quote\n" if i >= 95 else "") + f"story {i}", host, None, None)
            for host, n in (("a", 8), ("b", 10), ("c", 13)) for i in range(100)]
    got = drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not [r for r in got if "Footer" in r.text]
    assert sum("Quote" in r.text for r in got) == 15


def test_small_hosts(spark):
    rows = [(i, f"Menu\nstory {i}", "three", None, None) for i in range(3)]
    rows += [(10 + i, "one text\nin two versions", "two", None, None) for i in range(2)]
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {**{i: f"story {i}" for i in range(3)}, 10: rows[3][1], 11: rows[4][1]}


def test_counts_and_empty_table(spark):
    rows = [(i, f"Menu\nstory {i}", "a", "x", "y") for i in range(6)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = drop_boilerplate_lines(df, counts=("n_lines", "n_dropped"))
    assert {(r.n_lines, r.n_dropped) for r in got.collect()} == {(2, 1)}
    assert drop_boilerplate_lines(df.limit(0)).count() == 0
