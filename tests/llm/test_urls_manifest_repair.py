"""URL verdicts, dataset manifests and conversation repair, against brute force."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from rollbook.llm import conversation_repair, merkle_manifest, url_filter


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# ---- URLs ------------------------------------------------------------------

RULES = [("com", "/", "allow"), ("bad.com", "/x", "block"), ("a.bad.com", "/x/y/", "allow"), ("BAD.com", "", "allow"),
         ("bad.com", "", "block"), (None, "/", "block"), ("", "/", "block")]
# Made-up addresses, some deliberately odd.
URLS = [None, "", "no scheme", "://", "http://com/", "http://bad.com", "HTTP://BAD.com/xyz?q", "https://a.bad.com/x/y/z",
        "https://a.bad.com/x/y", "http://notbad.com/x", "http://É.org/a#b://c", "http://www.list.org/p/?utm_source=f&id=1#t",
        "https://list.org/p?id=1", "https://list.org/p?id=2", "https://deep.list.org/p?id=1", "http://x.org/" + "y" * 9000,
        "http://" + "a." * 3000 + "bad.com/x", "http://a\u2028b.com/\n/c"]


def brute_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("#")[0].split("?")[0]
    fits = [(len(h + p), h.lower() + p, v) for h, p, v in RULES
            if h and f".{host}".endswith("." + h.lower()) and path.startswith(p)]
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if url and "//www.list.org/p" in url or url == "https://list.org/p?id=1" else "allow"


@pytest.mark.parametrize("blocks", [1, 1 << 16])
def test_urls_get_the_longest_rule_or_the_list(spark, monkeypatch, blocks):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", blocks)  # a filter of one block is full of false hits
    listed = [(f"http://filler{i}.org/{i}",) for i in range(500)] + [("http://m.list.org/p/?ref=z&id=1",), (None,)]
    urls = URLS + URLS[:8]  # repeated rows
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    blocked = spark.createDataFrame(listed, "url string")
    got = sorted(map(tuple, url_filter.judged_urls(pages, rules, blocked).collect()))
    assert got == [(i, *brute_verdict(u)) for i, u in enumerate(urls)]
    assert url_filter.judged_urls(pages.limit(0), rules, blocked).count() == 0
    open_web = url_filter.judged_urls(pages, rules.limit(0), blocked.limit(0))
    assert open_web.where("verdict = 'allow' and rule is null").count() == len(urls)


def test_filter_rules_out_most_other_keys(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("key"))
    blocks = 5000 * url_filter.BITS_PER_KEY // 512
    bloom = url_filter.bloom_filter(keys, blocks)
    others = spark.range(5000).select(F.concat(F.lit("other"), "id").alias("key"))
    assert url_filter.possible_hits(keys, bloom, blocks).count() == 5000
    assert url_filter.possible_hits(others, bloom, blocks).count() < 150


# ---- manifest --------------------------------------------------------------

def brute_proofs(nodes, fanout):
    """The root of a tree, and the digests before and after each leaf's nodes, level by level."""
    under, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                for i in under[at]:
                    proofs[i].append(("".join(nodes[run[0]:at]), "".join(nodes[at + 1:run[-1] + 1])))
        under = [[i for at in run for i in under[at]] for run in runs]
        nodes = [sha("".join(nodes[at] for at in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout,levels", [(2, 1), (3, 1), (8, 4)])
def test_every_proof_leads_to_the_root(spark, monkeypatch, fanout, levels):
    monkeypatch.setattr(merkle_manifest, "FANOUT", fanout)
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    # Made-up documents: languages of many sizes, one of them null, and a repeated row.
    sizes = {None: 3, "": 1, "de": 2, "en": 37, "fr": 23, "é": 9}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    docs = [(i, None if i % 7 == 0 else f"s{i % 3}", lang, None if i % 5 == 0 else i, [None, "", "Tëxt 😀" * i][i % 3], i)
            for i, lang in enumerate(langs)]
    docs += [docs[10]]
    table = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string, root long")
    proved = merkle_manifest.manifest(table).select(
        "doc_id", "leaf", "subroot", "root", "proof",
        merkle_manifest.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect()

    def written(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    want, roots = {}, []
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        rows = sorted((d for d in docs if d[2] == lang), key=lambda d: d[0])
        leaves = [sha("".join(map(written, d[:5]))) for d in rows]
        root, proofs = brute_proofs(leaves, fanout)
        roots.append(root)
        want[lang] = [(d[0], leaf, root, proof) for d, leaf, proof in zip(rows, leaves, proofs)]
    root, upper = brute_proofs(roots, fanout)
    expected = sorted((i, leaf, sub, root, proof + up) for lang, up in zip(order, upper) for i, leaf, sub, proof in want[lang])
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in proved) == expected
    assert {r.folded for r in proved} == {root}
    assert merkle_manifest.manifest(table.limit(0)).count() == 0


# ---- conversations ---------------------------------------------------------

def sound(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return not roles or (rest != "" and len(rest) % 2 == 0 and rest == "ua" * (len(rest) // 2))


def brute_repair(turns):
    """Cheapest edits by trying them all; ``turns`` has (role, text, fault)."""
    best = None
    slots = [["", "I", "II"]] * (len(turns) + 1)
    for inserts in itertools.product(*slots):
        if sum(map(len, inserts)) > 2:  # more never pay off in so short a conversation
            continue
        for edits in itertools.product("DKR", repeat=len(turns)):
            if any(e != "D" and t[2] in ("blank", "duplicate") for e, t in zip(edits, turns)):
                continue
            audit = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:]))
            cost = 5 * audit.count("I") + sum({"D": 2, "K": 0, "R": 1}[e] + (5 if e != "D" and t[2] == "truncated" else 0)
                                              for e, t in zip(edits, turns))
            if best and (cost, audit) >= best[:2]:
                continue
            for new in itertools.product(("user", "assistant"), repeat=audit.count("I") + audit.count("R")):
                new, old, out = iter(new), iter(turns), []
                for e in audit:
                    role, text, _ = next(old) if e != "I" else (None, "", None)
                    if e != "D":
                        out.append((role if e == "K" else next(new), text))
                if sound("".join(r[:1] or "?" for r, _ in out)):
                    best = cost, audit, out
                    break
    return best


@pytest.mark.parametrize("block", [2, 1000])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    draw = random.Random(5)
    # Made-up turns, some deliberately broken.
    texts = ["Hi.", "What?", "cut off", "", " \n", "Yes!  ", None, "a", "b."]
    talks = {i: [(draw.choice([None, 0, 1, 2, 5]), draw.choice(["user", "assistant", "assistant", "user", "system", "tool", None]),
                  draw.choice(texts)) for _ in range(draw.randint(1, 4))] for i in range(60)}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Yes.")]
    rows = [(c, *t, 0) for c, turns in talks.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost long")
    every = table.unionByName(spark.createDataFrame([(99,)], "conv_id long"), allowMissingColumns=True)
    got = {r.conv_id: r for r in conversation_repair.repair_report(conversation_repair.repaired(table), every).collect()}
    assert set(got) == {*talks, 99} and got[99].cost == 0 and got[99].repaired_sha256 == sha("")
    for c, turns in talks.items():
        turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        seen, judged = set(), []
        for _, role, text in turns:
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else None if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
            judged.append((role, text, fault))
        cost, audit, out = brute_repair(judged)
        numbers = {t[0] for t in turns} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        faults = [sum(f == name for *_, f in judged) for name in ("blank", "duplicate", "truncated")]
        illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert tuple(got[c]) == (c, gaps, *faults, illegal, cost, audit, sha("\n".join(f"{r}:{t}" for r, t in out)))
    assert conversation_repair.repaired(table.limit(0)).count() == 0


def test_long_conversations_share_rules():
    text = "suauauaDbua" * 50
    known = conversation_repair.matrices([text.replace("D", "d"), "ua"])
    assert conversation_repair.cheapest(known["ua"]) == (0, "KK")
    short, rules = conversation_repair.frequent_pairs([text] * 3)
    assert len(short[0]) < 10 and len(rules) < 30
