"""Near-duplicate sets, resampling and conversation repair against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from pricelake.llm import conversation_repair as repair
from pricelake.llm import minhash, resampling

ODD_TEXTS = [None, "", " \n\t ", "a", "a", "A", "a b", "été  x  \n\n y", "go " * 700, "go go go go", "x" * 3000, "x" * 3000]


def documents(spark, texts):
    """Rows with extra columns named like results; text 3 has no id, and the last row is there twice."""
    rows = [(None if i == 3 else i, text, "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], "doc_id long, text string, n_shingles string, component_id string").repartition(3)


def altered_copies(rng, count, length, edits):
    """Copies of one text with some words exchanged, and the text itself last: few copies are close to each other."""
    base = [f"w{rng.randint(0, 10_000)}" for _ in range(length)]
    copies = []
    for _ in range(count):
        copy = list(base)
        for at in rng.sample(range(length), rng.randint(0, edits)):
            copy[at] = f"new{rng.randint(0, 10_000)}"
        copies.append(" ".join(copy))
    return [*copies, " ".join(base)]


def linked(texts, shingle_words, percent):
    """Smallest reachable row per row, by comparing every pair."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + shingle_words]) for i in range(max(1, len(words) - shingle_words + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                one, two = group[a], group[b]
                group = [min(one, two) if x in (one, two) else x for x in group]
    return sets, group


def test_similar_documents_equal_brute_force(spark):
    rng = random.Random(0)
    texts = [*ODD_TEXTS, *altered_copies(rng, 40, 60, 5), *altered_copies(rng, 25, 200, 14), *altered_copies(rng, 12, 9, 1)]
    sets, group = linked(texts, 4, 80)
    found = minhash.similar_documents(documents(spark, texts), shingle_words=4).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        i = 3 if row.doc_id is None else row.doc_id
        with_id = min((k for k in range(len(texts)) if group[k] == group[i] and k != 3), default=None)
        assert (row.n_shingles, row.component_id, row.kept) == (len(sets[i]), with_id, row.doc_id == with_id), texts[i]
    assert minhash.similar_documents(documents(spark, texts).limit(0)).count() == 0


def test_groups_without_a_central_text_are_found(spark):
    """A chain: each text is close to its neighbours alone."""
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[3 * i : 3 * i + 60]) for i in range(60)]
    found = minhash.similar_documents(documents(spark, texts), shingle_words=4).collect()
    assert {row.component_id for row in found} == {0}


def test_checksums_of_slices():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    starts, lengths = np.array([0, 7, 7, 100, 3000, 9]), np.array([5, 1, 5, 2000, 600, 5])
    assert resampling.crc32_of_slices(data, starts, lengths).tolist() == [zlib.crc32(data[a : a + n].tobytes()) for a, n in zip(starts, lengths, strict=True)]


def run_counts(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_WORDS", 50)  # texts then span several blocks
    rng = random.Random(2)
    vocabulary = ["Alpha", "beta2", "é", "Ünï", "a'b", "x-y", "42", "\x85", "\xa0z", "long" * 200]
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(vocabulary, k=rng.randint(0, 90))) for _ in range(120))]
    target = [" ".join(rng.choices(vocabulary[:3], k=30)) for _ in range(5)] + [None]
    assert [sorted(x.tolist()) for x in resampling.text_buckets(texts)[1]] == [sorted(run_counts(text)[1]) for text in texts]
    found = resampling.resample(documents(spark, texts), documents(spark, target).drop("doc_id"), percent=10).collect()
    rows = [(None if i == 3 else i, *run_counts(text)) for i, text in enumerate(texts)]
    rows.append(rows[-1])
    corpus, wanted = (Counter(x for _, features in some for x in features) for some in ([row[1:] for row in rows], map(run_counts, [*target, *target[-1:]])))
    size, wanted_size = corpus.total() + 10000, wanted.total() + 10000
    gain = lambda x: math.floor(1000 * math.log((wanted[x] + 1) * size / ((corpus[x] + 1) * wanted_size)))
    want = []
    for doc_id, n_words, features in rows:
        noise = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        want.append([doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32))), n_words])
    long_enough = [row for row in want if row[4] >= 20]
    drawn = heapq.nsmallest(len(long_enough) // 10, ((-row[3], row[0]) for row in long_enough))
    assert sorted((row.rank, -row.score, row.doc_id) for row in found if row.rank) == [(i, *row) for i, row in enumerate(drawn, 1)]
    key = lambda row: (row[0] is None, row[0] or 0)
    assert sorted((list(row[:4]) for row in found), key=key) == sorted((row[:4] for row in want), key=key)
    assert resampling.resample(documents(spark, texts).limit(0), documents(spark, target)).count() == 0
    assert resampling.resample(documents(spark, texts), documents(spark, target).limit(0)).count() == len(texts) + 1


def cheapest_by_search(turns):
    """All edit sequences in order of cost, then letters (a search over turn number and last role)."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, letters, at, said = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            return cost, letters
        place = (at, said[-1:] if said != "s" else "s")
        if place in done:
            continue
        done.add(place)
        steps = [(5, "I", at, said + x) for x in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            steps.append((2, "D", at + 1, said))
            if fault not in "bd":
                cut = 5 * (fault == "t")
                steps += [(cut, "K", at + 1, said + role), *((cut + 1, "R", at + 1, said + x) for x in "ua")]
        for more, letter, then, now in steps:
            if re.fullmatch("(s?(ua)*u?)?", now):
                heapq.heappush(queue, (cost + more, letters + letter, then, now))


def test_cheapest_edits_equal_a_search():
    rng = random.Random(3)
    for _ in range(3000):
        turns = [rng.choice("ssuuuaaax ") + rng.choice("oooootbd") for _ in range(rng.randint(0, 9))]
        assert repair.cheapest_edits(turns) == cheapest_by_search(turns), turns


def test_repair_report_and_turns(spark):
    # made-up conversations with every fault
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes. "), (1, 1, "assistant", "Yes. "), (1, 4, "user", "And"), (1, 5, "assistant", "\t"),
        (2, None, "system", "Be kind."), (2, 2, "tool", "Ok!"), (2, 3, None, "Sure?"), (2, 4, "user", None),
        (3, 7, "assistant", "Só."), (4, None, "user", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit("clash")).repartition(3)
    asked = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5)], "conv_id long")
    found = {row.conv_id: tuple(row[1:]) for row in repair.repair_report(table, asked).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 1, 1, 1, 1, 6, "KKDDD", sha("user:Hi.\nassistant:Yes. ")),
        2: (0, 1, 0, 0, 3, 4, "KRRD", sha("system:Be kind.\nuser:Ok!\nassistant:Sure?")),
        3: (0, 0, 0, 0, 0, 2, "D", sha("")),
        4: (0, 1, 0, 0, 0, 2, "D", sha("")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
    }
    marked = repair.mark_faults(table)
    rows = sorted(map(tuple, repair.repaired_turns(marked, repair.plan_repairs(marked)).collect()))
    assert rows == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes. "), (2, 0, "system", "Be kind."), (2, 1, "user", "Ok!"), (2, 2, "assistant", "Sure?")]
    assert repair.repair_report(table.limit(0), asked.limit(0)).count() == 0
