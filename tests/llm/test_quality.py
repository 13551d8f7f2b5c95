import random
import re
from collections import Counter

import pytest

from salecast.llm.quality import screen_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, hash string, lines int"


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def text_of(start, n):
    """Words that stay different when digits are ignored."""
    letters = str.maketrans("0123456789", "abcdefghij")
    return " ".join(str(start + i).translate(letters) for i in range(n))


TEXTS = [
    None, "", " \t\n\x0b ", "one", "a b c d e f g h", "a b c d e f g h " * 3, "x " * 500,
    text_of(0, 30) + " " + text_of(0, 30), "é à #* same\nsame\nsame\n\n", "nbsp joins   words",
    text_of(0, 20) + " " + text_of(5, 12) + " " + text_of(0, 9), text_of(0, 30_000) + " " + text_of(7, 20),
]


def test_statistics_equal_a_plain_count(spark):
    rows = [(i, t, "h", "clash", 1) for i, t in enumerate(TEXTS)]
    got = {r.doc_id: r for r in screen_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r, want = got[i], expected(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_furniture_depletes_only_pages_that_hold_little_else(spark):
    notice = "Accept all 12 cookies " + text_of(900, 25)
    rows = [(i, f"{notice}\n{text_of(1000 * i + 5000, 60)}", "shop", "", 0) for i in range(20)]
    rows += [(100 + i, f"{notice.upper()}\nitem {i}", "shop", "", 0) for i in range(3)]
    rows += [(150, "#$% ab|c* " * 30, "shop", "", 0)]
    rows += [(200, notice, "elsewhere", "", 0), (201, notice, None, "", 0)]
    copy = text_of(1, 40) + "\n" + text_of(100, 40)
    rows += [(300 + i, copy + (" end" if i % 2 else ""), "shop", "", 0) for i in range(30)]
    got = {r.doc_id: r.kept for r in screen_documents(
        spark.createDataFrame(rows, SCHEMA), max_line_documents=10).collect()}
    assert all(got[i] for i in range(20))
    assert not any(got[100 + i] for i in range(3))
    assert not got[150], "most of its words repeat"
    assert got[200] and got[201]
    assert all(got[300 + i] for i in range(30)), "copies of one document are not furniture"


def test_pages_that_share_many_lines_count_one_by_one(spark):
    shared = "\n".join(text_of(1000 * i, 12) for i in range(1, 21))
    rows = [(i, f"{shared}\n{text_of(50_000 + 100 * i, 5)}", "shop", "", 0) for i in range(60)]
    got = screen_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 60 and not any(r.kept for r in got)


def test_empty_table(spark):
    assert screen_documents(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("column", ["doc_id", "kept", "base_failed", "n_words"])
def test_columns(spark, column):
    assert column in screen_documents(spark.createDataFrame([], SCHEMA)).columns


def test_verdict_equals_plain_counting(spark):
    """Random pages of two hosts against dictionaries of which documents hold which line."""
    rng = random.Random(11)
    pool = [text_of(300 * i, rng.randint(3, 30)) for i in range(25)]
    rows = []
    for i in range(120):
        own = [text_of(10_000 + 100 * i, rng.randint(0, 40))]
        lines = rng.sample(pool, rng.randint(0, 6)) + own
        rows.append((i, "\n".join(lines), rng.choice(["a", "b"]), "", 0))
    limit, holders, left = 5, {}, {}
    plain = {i: [re.sub(r"\d+", "0", " ".join(line.lower().split())) for line in text.split("\n")]
             for i, text, *_ in rows}
    contents = {i: tuple(line for line in lines if line) for i, lines in plain.items()}
    for i, _, host, *_ in rows:
        for line in contents[i]:
            holders.setdefault((host, line), set()).add(contents[i])
    for i, _, host, *_ in rows:
        sizes = [(len(line), len(holders[host, line]) > limit) for line in contents[i]]
        total = sum(size for size, _ in sizes)
        left[i] = total - sum(size for size, common in sizes if common) >= 0.3 * total
    got = screen_documents(spark.createDataFrame(rows, SCHEMA), max_line_documents=limit).collect()
    assert {r.doc_id: r.kept for r in got} == {r.doc_id: left[r.doc_id] and not r.base_failed for r in got}
    assert len({r.kept for r in got if not r.base_failed}) == 2
