"""What goes into archives, token files, sequences and chat texts comes out again."""

from __future__ import annotations

import gc
import hashlib
import io
import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lessonlake.llm import chat, packing, token_files, warc
from lessonlake.llm.tokens import Encoder, tokenizer_spec

TEXTS = [None, "", "a", "Two  words \n and\ttabs ", "é ü 中文 ١٢ don't", "<|endoftext|> x", "a <|endoftext|>b <|endoftext", "word " * 5000, "same", "same",
         " lead", "x\x1c y", "\n\n a\n \nb"]


@pytest.fixture(scope="module")
def plain():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: found.encode(text or "", add_special_tokens=False).ids


def _docs(spark, texts=TEXTS):
    return spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_encoder_equals_the_tokenizer(plain):
    random = np.random.default_rng(1)
    texts = ["".join(random.choice(list("ab  \n\t'sé1. \x1c,中Ā#%"), size=random.integers(0, 15))) for _ in range(2000)]
    encoder = Encoder(tokenizer_spec())
    assert all(encoder.encode(t).tolist() == plain(t) for t in [*TEXTS, *texts])


def test_encoder_forgets_only_what_it_can_learn_again(plain, monkeypatch):
    monkeypatch.setattr("lessonlake.llm.tokens.MEMORY_WORDS", 20)
    encoder = Encoder(tokenizer_spec())
    for i in range(60):
        text = " ".join(f"word{j % 37} and{j}" for j in range(i, i + 9))
        assert encoder.encode(text).tolist() == plain(text)


def test_encoder_takes_texts_together(plain):
    encoder = Encoder(tokenizer_spec())
    assert encoder.encode_all(pa.array([], pa.string())) == []
    # Made-up texts: blanks before words, line breaks, other scripts, punctuation and quotes.
    texts = pa.array([*TEXTS, " \nab", "  x", "\nab\ncd", "it's (a) \"b\"-c/d_e", "x\u00a0 y \u3000z", "\x00 \ud7ff é\u0301"])
    for part in (texts, texts.slice(3), texts.slice(5, 4)):
        assert [ids.tolist() for ids in encoder.encode_all(part)] == [plain(t) for t in part.to_pylist()]


def test_encoder_asks_for_each_part_of_words_once():
    encoder, asked = Encoder(tokenizer_spec()), []
    merge = encoder.merge
    encoder.merge = lambda part: asked.append(part) or merge(part)
    encoder.encode("a zither. zither, zither\nzither! zither")
    assert asked.count("Ġzither") == 1


def test_encoder_keeps_words_in_little_memory():
    encoder, before = Encoder(tokenizer_spec()), pa.total_allocated_bytes()
    words = " ".join(f"w{i:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(100_000))
    tracemalloc.start()
    encoder.encode(words)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 60 * 100_000


def test_workers_let_go_of_the_encoder(spark):
    def encoders(batches):
        for _ in batches:
            gc.collect()
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "Encoder" for x in gc.get_objects())]})

    packing.pack(_docs(spark).repartition(4)).collect()
    assert {r["n"] for r in spark.range(0, 40, 1, 4).mapInArrow(encoders, "n long").collect()} == {0}


def test_token_files(spark, plain):
    found = token_files.read_token_files(token_files.write_token_files(_docs(spark).repartition(3))).orderBy("doc_id").collect()
    ids = [[*plain(t), 2] for t in TEXTS]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in found] == ids
    assert [r["start"] for r in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    assert token_files.read_token_files(token_files.write_token_files(_docs(spark).limit(0))).count() == 0


@pytest.mark.parametrize("counts", [[5], [0, 3, 0, 9], [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89], [1] * 300])
def test_code_lengths_are_limited_and_complete(counts):
    lengths = token_files.code_lengths(np.array(counts), 5)
    used = lengths[np.array(counts) > 0].astype(float)
    assert used.max() <= max(5, np.ceil(np.log2(len(used))))
    assert len(used) == 1 or (2.0**-used).sum() == 1
    ids = np.random.default_rng(2).choice(np.flatnonzero(counts), 3000).astype(np.int32)
    bits, offsets = token_files.encode_bits(ids, token_files.canonical_codes(lengths)[0], lengths)
    assert token_files.Decoder(lengths).decode(bits, offsets, len(ids)).tolist() == ids.tolist()


def test_unlimited_code_lengths_are_as_short_as_huffmans():
    import heapq
    counts = np.random.default_rng(6).integers(1, 1000, 200)
    heap, total = sorted(counts.tolist()), 0
    while len(heap) > 1:
        both = heapq.heappop(heap) + heapq.heappop(heap)
        total += both
        heapq.heappush(heap, both)
    assert (token_files.code_lengths(counts, 40) * counts).sum() == total


def test_packing(spark, plain):
    texts = [*TEXTS, *("tok " * n for n in range(1, 900, 7))]
    rows = packing.pack(_docs(spark, texts), 256).collect()
    ids = {3 * i: [*plain(t), 1] for i, t in enumerate(texts)}
    own: dict[int, list] = {}
    lying: dict[int, list] = {}
    for r in rows:
        own.setdefault(r["doc_id"], []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        lying.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert r["doc_tokens"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"]) // 4
    for doc, pieces in own.items():
        assert [at for at, _ in sorted(pieces)] == np.cumsum([0, *(len(x) for _, x in sorted(pieces))])[:-1].tolist()
        assert sum((x for _, x in sorted(pieces)), []) == ids[doc]
    assert own.keys() == ids.keys()
    for parts in lying.values():
        assert [at for at, _ in sorted(parts)] == np.cumsum([0, *(n for _, n in sorted(parts))])[:-1].tolist()
        assert sum(n for _, n in parts) <= 256
    assert packing.pack(_docs(spark).limit(0)).count() == 0


def test_best_fit_takes_the_tightest_window():
    random = np.random.default_rng(7)
    lengths = random.integers(1, 101, 2000)
    window, offset, used = packing.best_fit(lengths, 100)
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - n)
    assert used == len(rooms)
    assert sorted(100 - np.bincount(window, lengths)) == sorted(rooms)
    assert used <= 1.01 * lengths.sum() / 100 + 1


def test_archives(spark):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (5, "u", long), (3, "u", "short"), (4, "u", "short"), (6, "u", None),
             (7, "u", "\r\n\r\n" + "x" * 3_000_000), (8, "u", "")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(rows)).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        payload = (html or "").encode()
        r = found[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 5) if page in (1, 2) else ("response", None))
        assert r["payload"] == (None if page in (1, 2) else payload)
    assert warc.read_archives(warc.write_archives(rows.limit(0))).count() == 0


def test_damaged_archives_are_refused():
    """The records are deliberately cut short and altered here."""
    good = warc.record(1, "u", b"payload", None, "2025-06-01T00:00:00Z")
    assert [warc.parse(x)["payload"] for x in warc.members(io.BytesIO(good * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError, match="within a record"):
        list(warc.members(io.BytesIO(good + good[:-9])))
    content = next(warc.members(io.BytesIO(good)))
    with pytest.raises(ValueError, match="digest"):
        warc.parse(content.replace(b"payload\r\n", b"paYload\r\n"))
    with pytest.raises(ValueError, match="content-length"):
        warc.parse(content[:-5])


#: Made-up messages that hold control strings and escapes.
ODD = ["<|turn|>user<|text|>x<|end|>\n", "\\", "<", "|end|>", "<\\|", "<<||\\\\|", "", None, "é中\U0001F600", "$1 \\$1"]


def test_chat_texts_read_back(spark):
    rows = [(c, t, "assistant" if t % 2 else "user", ODD[(c + t) % len(ODD)]) for c in range(10) for t in range(1 + c)]
    rows += [(50, None, None, "last"), (50, 1, "assistant", "same"), (50, 1, "assistant", "same")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = chat.read_back(chat.format_trees(chat.thread_as_tree(table)))
    assert dict(back.dtypes)["n_turns"] == "bigint"
    found = {r["conv_id"]: r for r in back.collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1]))
        whole = "".join(f"{r or ''}\n{x or ''}\n" for _, _, r, x in own)
        learnt = "".join(x or "" for _, _, r, x in own if r == "assistant")
        r = found.pop(conv)
        assert (r["n_turns"], r["turns_sha256"]) == (len(own), hashlib.sha256(whole.encode()).hexdigest())
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())
    assert not found


def test_best_branches_of_reply_trees(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, None), (1, 4, 3, 3.0), (1, 5, 3, 3.0), (2, 1, 9, 1.0), (3, 1, 2, 1.0),
            (3, 2, 1, 1.0)] + [(4, i, i - 1 if i else None, 0.0) for i in range(70)]
    table = spark.createDataFrame([(*r, "user", f"m{r[1]}") for r in rows],
                                  "tree_id long, message_id long, parent_id long, score double, role string, text string")
    found = chat.format_trees(table, branches=2).orderBy("tree_id", "branch")
    turns = [(r["tree_id"], r["leaf_id"], [t["text"] for t in r["t"]])
             for r in found.withColumn("t", chat.read_turns(found["formatted"])).collect()]
    assert turns == [(1, 4, ["m1", "m3", "m4"]), (1, 5, ["m1", "m3", "m5"]), (2, 1, ["m1"]), (4, 69, [f"m{i}" for i in range(70)])]
    assert chat.format_trees(table.limit(0)).count() == 0
