from salecast.llm.lines import chunk_ends, remove_repeated_lines

SCHEMA = "doc_id long, text string, removed string, hash int"


def lines(prefix, n):
    return [f"{prefix} line {i} é" for i in range(n)]


def expected(rows):
    """Texts left when every repeated chunk of two lines or more is dropped one after the other."""
    seen, out = set(), {}
    for key, text in sorted((k, t) for k, t in rows):
        kept, start, before, all_lines = [], 0, "", (text or "").split("\n")
        for end in chunk_ends([x.encode() for x in all_lines]):
            chunk = "\n".join(all_lines[start:end])
            if end - start < 2:  # a last line goes with the chunk before it
                chunk = f"{before}\n{chunk}" if before.strip() else ""
            if not chunk.strip() or chunk not in seen:
                kept += all_lines[start:end]
            seen.add(chunk)
            start, before = end, chunk
        out[key] = None if text is None else "\n".join(kept)
    return out


def test_removes_what_a_plain_loop_removes(spark):
    shared = lines("shared", 40)
    rows = [(1, "\n".join(lines("a", 7) + shared + lines("b", 5))), (2, None), (3, ""), (4, "\n\n\n\n"),
            (5, "\n".join(lines("c", 12) + shared)), (6, "\n".join(shared + lines("d", 3))),
            (7, "one line"), (8, "one line"), (9, "\n".join(shared)), (10, "\n".join(shared)),
            (11, "\n".join(["same"] * 50)), (12, "\n".join(lines("e", 2000)))]
    got = {r.doc_id: r for r in remove_repeated_lines(
        spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA)).collect()}
    want = expected(rows)
    assert {k: r.text for k, r in got.items()} == want
    assert got[10].text == "" and got[10].n_removed_lines == 40
    assert got[5].n_removed_lines >= 30, "boundaries recover soon after other text"
    assert got[8].text == "one line"


def test_copies_leave_no_last_line(spark):
    rows = [(100 * copy + n, "\n".join(lines(f"text {n}", n)), "", 0) for n in range(2, 20) for copy in range(2)]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[n] and got[100 + n] == "" for n in range(2, 20))


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
