"""Corpus operators against brute force and round trips, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from pricelake.llm import byte_pairs, huffman, language, quality, repeats, simhash
from pricelake.llm.chat import CONTROL, GUARD, escape, parse, render, unescape
from pricelake.llm.packing import pack_documents
from pricelake.llm.token_store import read_token_store, write_token_store
from pricelake.llm.tokenizing import SPACED_CHUNKS, WORD_CHUNKS, ChunkTokenizer
from pricelake.llm.transcripts import transcript_digests
from pricelake.llm.vector_search import top_inner_products
from pricelake.llm.warc import read_archive, write_archive
from pricelake.llm.workers import releasing_memory

DOCUMENTS = "doc_id long, text string, lang string, n_words string, id string"
ODD_TEXTS = [None, "", " \n\t ", "a", "été  x  \n\n y", "<|endoftext|> <|startoftext|>", "😀 \x1c\x85 é", "go " * 700, "x" * 3000, "1234567 !!! a'b don't", "  a   b\r\n  c ", "<s>"]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    """Rows with extra columns named like results; text 3 has no id, and the last row is there twice."""
    rows = [(None if i == 3 else i, text, "en", "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[-1:]], DOCUMENTS).repartition(3)


def some_prose(seed, count=40):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(60)]
    shared = rng.choices(words, k=55)
    texts = []
    for _ in range(count):
        text = rng.choices(words, k=rng.randint(0, 120))
        if rng.random() < 0.5:
            at, start = rng.randint(0, len(text)), rng.randint(0, 30)
            text[at:at] = shared[start : start + rng.randint(15, 50)]
        texts.append(" ".join(text))
    return texts


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=6).round(1 if i % 2 else 3).tolist() for i in range(300)}
    rows = [*vectors.items(), (7, vectors[7]), (400, None), (401, [1.0, None]), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("clash"))
    found = top_inner_products(table, F.col("vec_id") % 50 == 0, k=5, shard_rows=60, leaf_rows=8).collect()
    ints = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors.items()}
    want = []
    for query in range(0, 300, 50):
        best = sorted((-int(ints[query] @ v), i) for i, v in ints.items() if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    base = some_prose(2, 12)
    texts = [*ODD_TEXTS, *base, *(text + " abc" for text in base), base[0].upper()]
    found = simhash.near_duplicate_groups(documents(spark, texts)).collect()

    def bits(text):
        words = (text or "").encode().lower().split()
        hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {None if i == 3 else i: bits(text) for i, text in enumerate(texts)}
    group = {i: {i} for i in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for member in group[a]:
                    group[member] = group[a]
    assert len(found) == len(texts) + 1
    for row in found:
        assert row.fingerprint % 2**64 == prints[row.doc_id]
        assert row.component_id == min((i for i in group[row.doc_id] if i is not None), default=None)
    assert simhash.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0
    with pytest.raises(ValueError, match="even"):
        simhash.near_links(documents(spark, texts), 3)


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_equal_brute_force(spark, seed):
    texts = [*ODD_TEXTS, *some_prose(seed), "a b " * 40, "b a " * 40, "c " * 50]
    found = repeats.find_repeats(documents(spark, texts))
    cut = found.select("document.doc_id", repeats.without_repeats(F.col("text"), F.col("repeats")).alias("cut")).collect()
    seen, want = set(), {}
    for i, text in sorted(enumerate(texts), key=lambda x: (x[0] != 3, x[0])):  # the text without id comes first
        words, gone = (text or "").encode().split(), set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            gone |= set(range(start, start + 20)) if window in seen else set()
            seen.add(window)
        want[None if i == 3 else i] = len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
    assert len(cut) == len(texts) + 1
    assert all(tuple(row.cut) == want[row.doc_id] for row in cut)
    assert repeats.find_repeats(documents(spark, texts).limit(0)).count() == 0


def test_languages_are_told_on_held_out_texts(spark):
    rng = random.Random(5)
    speech = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["größe", "über", "straße", "auch"], "cc": ["niño", "señor", "mañana", "qué"]}
    rows = [(i, " ".join(rng.choices(speech[lang], k=12)), lang) for i, lang in enumerate(rng.choices(list(speech), k=400))]
    odd = [(1000, None, "aa"), (1001, "123 ...", "bb"), (1002, "lorem ipsum", None), (None, "über auch", "bb")]
    table = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").withColumn("score", F.lit("clash"))
    found = {row.doc_id: row for row in language.identify_languages(table).collect()}
    held_out = [(found[i].lang_pred, lang) for i, _, lang in rows if found[i].held_out]
    assert len(held_out) > 50 and sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in found.values())
    assert {found[1000].lang_pred, found[1001].lang_pred} == {"und"} and found[1002].lang_pred == "aa"
    again = {row.doc_id: row for row in language.identify_languages(table.repartition(7, "text")).collect()}
    assert again == found
    kept = language.with_known_language(table, language.fit_language_model(table)).collect()
    assert len(kept) == len(rows) + 2 and {row.score for row in kept} == {"clash"}
    nothing = language.identify_languages(table.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {row.lang_pred for row in nothing} == {"und"}
    assert language.identify_languages(table.limit(0)).count() == 0


def test_quality_measures_and_verdict(spark):
    rng = random.Random(1)
    good = ["".join("".join(rng.choices("abcdefgh", k=5)) + (". " if k % 9 == 8 else " ") for k in range(90)) for _ in range(60)]
    bad = [" ".join(w + "$$$" for w in some_prose(i, 2)[1].split() + ["word"] * 3 + [str(k) + "a" for k in range(60)]) for i in range(8)]
    texts = [*ODD_TEXTS, "a b c a b c d\na b c a b c d\n\n x", *good, *bad]
    rows = {row.document.doc_id: row for row in quality.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        at = {}
        for k in range(len(words) - 2):
            at.setdefault(tuple(words[k : k + 3]), []).append(k)
        repeated = {k + j for places in at.values() if len(places) > 1 for k in places for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        got = rows[None if i == 3 else i].measures
        assert (got.n_words, got.word_chars, got.n_symbols, got.n_dup_lines, got.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
    verdict = lambda some: [rows[i].kept for i, text in enumerate(texts) if text in some]
    assert all(verdict(good)) and not any(verdict(bad))
    assert quality.judge_quality(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("name, chunks", [("byte_bpe_50k.json", SPACED_CHUNKS), ("word_bpe_49k.json", WORD_CHUNKS)])
def test_chunks_have_the_ids_of_the_whole_text(name, chunks):
    library = Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    mine, rng = ChunkTokenizer(tokenizer_file(name), chunks, most_kept=50), random.Random(3)
    made = ["".join(rng.choices(" \n\t\r\xa0 ab'sé1!<>|\x1c\x85", k=30)) for _ in range(1500)]
    texts = [x for x in ODD_TEXTS if x] + made
    for text, ids in zip(texts, mine.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name, chunks", [("byte_bpe_50k.json", SPACED_CHUNKS), ("word_bpe_49k.json", WORD_CHUNKS)])
def test_a_word_is_encoded_once_before_any_punctuation(name, chunks):
    inputs, mine = [], ChunkTokenizer(tokenizer_file(name), chunks)
    joining = mine._joining

    class Counting:
        def encode_batch_fast(self, texts, **options):
            inputs.extend(texts)
            return joining.encode_batch_fast(texts, **options)

    mine._joining = Counting()
    list(mine.encode(["a maison, maison. maison! maison;) maison"]))
    assert len(inputs) == 1 and inputs[0].count("maison") == 1


def test_a_word_is_the_same_chunk_before_any_punctuation():
    assert re.findall(SPACED_CHUNKS, " maison, maison. l'été") == [" maison", ",", " maison", ".", " l'été"]
    assert re.findall(WORD_CHUNKS, "maison, maison. l'été") == ["maison", ",", "maison", ".", "l'été"]


def test_decoding_keeps_rows_without_ids(spark):
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    rows = spark.createDataFrame([(1, [70, 71]), (2, []), (3, None)], "doc_id long, ids array<int>")
    tokens = {rank: token for token, rank in byte_pairs.read_ranks(path).items()}
    assert [row.text for row in byte_pairs.decode_ids(rows, path).sort("doc_id").collect()] == [(tokens[70] + tokens[71]).decode(), "", ""]


def test_token_store_round_trip(spark, tmp_path):
    texts = [*ODD_TEXTS, *some_prose(4)]
    write_token_store(documents(spark, texts), tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "store"))
    stored = sorted(read_token_store(spark, str(tmp_path / "store")).collect(), key=lambda row: row.start)
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    order = [3, *(i for i in range(len(texts)) if i != 3), len(texts) - 1]
    start = 0
    for i, row in zip(order, stored, strict=True):
        ids = [*library.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert (row.doc_id, row.start, row.n_tokens) == (None if i == 3 else i, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    write_token_store(documents(spark, texts).limit(0), tokenizer_file("byte_bpe_50k.json"), str(tmp_path / "empty"))
    assert read_token_store(spark, str(tmp_path / "empty")).count() == 0


def test_code_lengths_are_limited_and_best():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    assert (counts * huffman.code_lengths(counts, 16)).sum() == 363  # the plain Huffman code's size
    short = huffman.code_lengths(counts, 4)
    assert short.max() == 4 and sum(2.0 ** -int(n) for n in short) <= 1
    for symbols in (np.array([5]), np.arange(3), np.arange(400) * 7):
        ids = np.random.default_rng(0).choice(symbols, 1000)
        used, n = np.unique(ids, return_counts=True)
        code = huffman.canonical_code(used, huffman.code_lengths(n, 10))
        payload, offsets = huffman.pack(ids, code, 64)
        assert (huffman.unpack(payload, offsets, len(ids), code, 64) == ids).all()


def test_packing_places_every_token_once(spark):
    texts = [*ODD_TEXTS, *some_prose(6)]
    pieces = pack_documents(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), window=64).collect()
    sequences = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        line = sequences.setdefault(piece.sequence_id, [])
        assert piece.offset == len(line) and len(piece.ids) == 4 * piece.length
        line += np.frombuffer(piece.ids, "<u4").tolist()
    assert [len(sequences[i]) for i in range(len(sequences) - 1)] == [64] * (len(sequences) - 1)
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    library.encode_special_tokens = True
    parts = {}
    for piece in pieces:
        parts.setdefault(piece.doc_id, {})[piece.start] = np.frombuffer(piece.ids, "<u4").tolist()
    for i, text in enumerate(texts[:-1]):  # the last one is there twice
        whole = [x for _, ids in sorted(parts[None if i == 3 else i].items()) for x in ids]
        assert whole == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    assert pack_documents(documents(spark, texts).limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_byte_pairs_equal_tiktoken(spark):
    path, rng = tokenizer_file("byte_bpe_multi_50k.tiktoken"), random.Random(8)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    made = ["".join(rng.choices("aaabcdeinrst éß\n漢字かな مرحبا😀'1", k=60)) for _ in range(300)]
    coder, tokens = byte_pairs.BytePairs(path, byte_pairs.SPLIT, most_kept=100), {rank: token for token, rank in ranks.items()}
    for text in made:
        assert coder.encode(text).tolist() == library.encode_ordinary(text), text
        assert "".join(byte_pairs.decode(library.encode_ordinary(text), tokens, step=1)) == text
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(documents(spark, ODD_TEXTS), path), path).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        text = ODD_TEXTS[3 if row.doc_id is None else row.doc_id] or ""
        assert row.text == text and row.ids == library.encode_ordinary(text)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(documents(spark, ODD_TEXTS).limit(0), path), path).count() == 0


def test_archive_round_trip(spark, tmp_path):
    bodies = [None, "", "<p>é</p>", "<p>é</p>", "a\r\n\r\nb", "x" * 5000, "<p>é</p>", "WARC/1.1\r\n"]
    rows = [(i, f"http://a.example/ü?{i}\r\nX: 1" if i % 2 else None, body, "clash") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame([*rows, rows[5], (None, "u", "a\r\n\r\nb", "")], "page_id long, url string, html string, refers_to string")
    write_archive(pages, str(tmp_path / "warc"), roll_bytes=700)
    records = read_archive(spark, str(tmp_path / "warc"))
    assert records.select(F.spark_partition_id()).distinct().count() > 1
    found = records.collect()
    assert len(found) == len(bodies) + 2
    kept = {(body or ""): i for i, body in enumerate(bodies)}
    for row in found:
        body = (bodies[row.page_id] if row.page_id is not None else "a\r\n\r\nb") or ""
        data = body.encode()
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if row.record_type == "response":
            assert row.page_id == kept[body] and row.payload == data and row.refers_to is None
        else:
            assert row.refers_to == kept[body] and row.payload is None
    assert sum(row.record_type == "response" for row in found) == len(kept)
    files = list((tmp_path / "warc").glob("*.warc.gz"))
    assert len(files) > 1 and all(gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files)
    write_archive(pages.limit(0), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_chat_markup_in_texts_is_reversible():
    rng = random.Random(9)  # made-up texts of markup and guards
    for _ in range(2000):
        text = "".join(rng.choices([*CONTROL, GUARD, "<", ">", "s", "\n", "ok", "\\"], k=6))
        assert unescape(escape(text)) == text and not any(x in escape(text) for x in CONTROL)
        assert parse(render(text, text)[0]) == (text, text)


def test_transcripts_fold_their_events(spark):
    # a made-up log: streamed deltas, an edit, a regeneration, nulls and a repeated turn
    events = [
        (1, 0, 0, 0, "delta", "user", "he"), (1, 0, 0, 1, "delta", None, "llo"),
        (1, 1, 0, 0, "delta", "assistant", "bad"), (1, 1, 0, 1, "regenerate", None, "go"), (1, 1, 0, 2, "delta", None, "od </s>"),
        (1, 1, 5, 0, "delta", "assistant", "twin"), (1, None, 0, 0, "delta", None, None),
        (2, 0, 0, 0, "delta", "user", "x"), (2, 0, 0, 1, "edit", "system", "y"),
    ]
    log = spark.createDataFrame(events, "conv_id long, turn long, message long, seq long, action string, role string, text string")
    found = {row.conv_id: row for row in transcript_digests(log.repartition(4)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1].n_turns == 4 and found[1].turns_sha256 == sha("user\nhello\nassistant\ngood </s>\nassistant\ntwin\n\n\n")
    assert (found[1].loss_chars, found[1].loss_sha256) == (13, sha("good </s>twin"))
    assert found[2].turns_sha256 == sha("system\ny\n") and found[2].loss_chars == 0
    assert transcript_digests(log.limit(0)).count() == 0


def test_a_finished_task_leaves_no_unused_memory():
    held = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * 4096

    def step(batches):
        # Small blocks between ones that stay: the C library keeps those that are freed, as they are not at the end.
        blocks = [bytes(2000) for _ in range(100_000)]
        kept.extend(blocks[::1000])
        yield from batches

    kept, before = [], held()
    assert list(releasing_memory(step)(iter([1, 2]))) == [1, 2]
    assert held() - before < 50_000_000
