"""Reply trees and chat formatting. All messages are made up."""

from __future__ import annotations

import hashlib

from starloom.llm.chat import as_replies, best_chats, read_chats, reply_paths
from starloom.llm.queries import chat_digests

TREE = "tree long, id long, parent long, score double, role string, text string"


def paths(spark, rows, branches):
    df = spark.createDataFrame([(*r, "user", str(r[1])) for r in rows], TREE).coalesce(1)
    out = {}
    for r in reply_paths(df, branches).collect():
        out.setdefault((r.tree, r.branch), {})[r.depth] = r.id
    return {k: [v[d] for d in sorted(v)] for k, v in out.items()}


def test_branches_are_ranked_by_mean_score(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 5, 3, None),
            (2, 9, 77, 1.0), (3, 20, 21, 1.0), (3, 21, 20, 1.0)]
    chains = {n: [1000 * n + i for i in range(n)] for n in (1, 2, 3, 8, 37)}
    rows += [(n, i, i - 1 if i % 1000 else None, 1.0) for n, ids in chains.items() for i in ids
             if n > 3]
    long = {(n, 1): ids for n, ids in chains.items() if n > 3}
    assert paths(spark, rows, 1) == {(1, 1): [1, 2, 4], (2, 1): [9]} | long
    assert paths(spark, rows[:8], 5) == {(1, 1): [1, 2, 4], (1, 2): [1, 3, 5], (2, 1): [9]}


# Roles and texts that quote or break the template's marks.
HARD = ["### x: </turn>\n", "\\", "\\\\</turn>", "####### :", None, "", "<\\/turn>", "a: b: ",
        "😀 \\😀", "</turn", "\n", "#\\#\\#", "role:", ": "]


def test_round_trip(spark):
    rows = [(7, i, HARD[-i % len(HARD)] if i % 3 else "assistant", t) for i, t in enumerate(HARD)]
    rows += [(8, None, "user", "first"), (8, 1, "assistant", "b"), (8, 1, "assistant", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = best_chats(as_replies(df.repartition(3)))
    got = {r.tree: r for r in read_chats(chats).collect()}
    plain = [((r or ""), (t or "")) for _, _, r, t in rows]
    assert [tuple(t) for t in got[7].turns] == plain[:len(HARD)]
    assert got[7].trained == "".join(t for r, t in plain[:len(HARD)] if r == "assistant")
    assert [tuple(t) for t in got[8].turns] == plain[len(HARD):]
    raw = chats.where("tree = 7").first().formatted
    assert raw.count("</turn>") == len(HARD) and raw.count("###") == len(HARD)

    digest = {r.conv_id: r for r in chat_digests(df).collect()}[7]
    whole = "".join(f"{r}\n{t}\n" for r, t in plain[:len(HARD)])
    assert digest.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert digest.n_turns == len(HARD) and digest.formatted_chars == len(raw)


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_digests(df).collect() == []
