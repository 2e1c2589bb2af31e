"""Every corpus query and the pipeline, column by column, on a small made-up folder of tables with odd rows."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from legwork.llm import queries

WORDS = [f"{a}{b}" for a in ("lo", "mi", "ka", "ter", "san", "vel") for b in ("ra", "ne", "dor", "lin", "pu")]
SPACE = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(11)
    prose = lambda n: " ".join(rng.choice(WORDS, n))
    found = [prose(30 + i) + "\n" + prose(20) + "." for i in range(150)]
    found += [found[0], found[0], found[1] + " end", None, "", " \n\t", "Ünï cödé " * 30, prose(9), "bad $$ ## " * 25, found[2] + "\n" + found[2]]
    # Made-up credentials, some of them too short.
    found.append(f'x password = "hunter2hunter2" Token: abc API_KEY=\'{"k9" * 12}\' AKIA{"Q7" * 10} {"0123456789abcdef" * 2} AKIA12')
    found.append("é secret:" + "ab.cd/" * 3 + " é " + "deadbeef" * 4 + "\npasswd : short1")
    found.append(f"{prose(12)} {BENCHMARK.upper()} {prose(4)} tiny, ITEM!")
    found.append(prose(3000))
    return dict(enumerate(found))


BENCHMARK = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("corpus"))
    source = lambda i: None if i % 11 == 5 else "big" if i % 3 else f"s{i % 4}"
    docs = [(i, t, "en" if i % 7 else None, source(i), None if t is None else len(t), "x") for i, t in texts.items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, size string"),
        "benchmark": ([(1, BENCHMARK), (2, "tiny item"), (3, None), (20, "three four five six seven eight nine ten eleven twelve")], "item_id long, text string"),
        "labels": ([(i, int("$$" not in (t or "$$")), 0) for i, t in texts.items()], "doc_id long, quality int, toxic int"),
        "embeddings": ([(i, [float(i % 5), 1.0, float(i % 3)], i % 4) for i in range(120)], "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def result(spark, folder, query, types):
    """The rows by document, with the columns of these names and types first."""
    found = query(spark, folder)
    assert set(types) <= {f"{n} {t}" for n, t in found.dtypes}
    return {r[0]: r for r in found.select(*(t.split(" ")[0] for t in types), "*").collect()}


def test_rules(spark, folder, texts):
    types = ["doc_id bigint", "n_words bigint", "word_chars bigint", "n_symbols bigint", "n_dup_lines bigint", "n_repeat_words bigint"]
    got = result(spark, folder, queries.document_rules, [*types, "base_failed boolean", "kept boolean"])
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        own = SPACE.findall(text or "")
        lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
        windows = Counter(tuple(own[k : k + 5]) for k in range(len(own) - 4))
        repeated = {k + j for k in range(len(own) - 4) if windows[tuple(own[k : k + 5])] > 1 for j in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(own) < 10 or 100 * len(repeated) > 20 * len(own)
        assert tuple(got[i])[:7] == (i, len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(repeated), failed), i
        assert not (failed and got[i].kept)
    assert sum(r.kept for r in got.values()) > 100


def test_secrets(spark, folder, texts):
    types = ["doc_id bigint", "n_assign bigint", "n_access bigint", "n_hex bigint", "base_sha256 string", "spans string"]
    got = result(spark, folder, queries.document_secrets, types)
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    for i, text in texts.items():
        text = text or ""
        kinds = [
            [m.span() for m in assign.finditer(text) if len(m[1]) >= 6],
            [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
            [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        ]
        base = sorted((start, kind, end) for kind, spans in enumerate(kinds) for start, end in spans)
        listed = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in base]
        assert tuple(got[i])[1:5] == (*map(len, kinds), sha(",".join(listed))), i
        assert set(listed) <= set(got[i].spans.split(","))
    assert sum(r.n_assign for r in got.values()) == 4 and sum(r.n_hex for r in got.values()) == 2


def test_benchmark_passages(spark, folder, texts):
    types = ["doc_id bigint", "n_words bigint", "n_hit bigint", "n_items bigint", "items_sha256 string", "contaminated boolean"]
    got = result(spark, folder, queries.benchmark_passages, types)
    items = {str(r.item_id): LETTERS.findall(lowered(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    for i, text in texts.items():
        own, hit, found = LETTERS.findall(lowered(text)), set(), set()
        for name, words in items.items():
            n = min(10, len(words))
            windows = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
            for k in range(len(own)):
                if tuple(own[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(name)
        assert tuple(got[i])[:6] == (i, len(own), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)), i
    assert sum(r.contaminated for r in got.values()) == 1


def test_tokens(spark, folder, texts):
    got = result(spark, folder, queries.document_tokens, ["doc_id bigint", "n_bytes bigint", "n_tokens bigint", "over_limit boolean"])
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.MODEL_FILE))
    for i, text in texts.items():
        n = len(model.encode(text or ""))
        assert tuple(got[i])[:4] == (i, len((text or "").encode()), n, n > 4096)
    assert any(r.over_limit for r in got.values())


def test_groups(spark, folder, texts):
    got = result(spark, folder, queries.document_groups, ["doc_id bigint", "fingerprint string", "component_id bigint"])
    prints = {}
    for i, text in texts.items():
        own = SPACE.findall(lowered(text))
        runs = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    lowest = {}
    for i in prints:
        todo = [] if i in lowest else [i]
        while todo:
            j = todo.pop()
            if j not in lowest:
                lowest[j] = i
                todo += [k for k in prints if (prints[j] ^ prints[k]).bit_count() <= 2]
    assert {i: tuple(r)[1:3] for i, r in got.items()} == {i: (f"{prints[i]:016x}", lowest[i]) for i in texts}
    assert lowest[150] == 0


def test_mix(spark, folder, texts):
    types = ["doc_id bigint", "size bigint", "source_size bigint", "target double", "taken bigint"]
    got = result(spark, folder, queries.document_mix, types)
    assert got == result(spark, folder, queries.document_mix, types)
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    size = {i: len(SPACE.findall(t or "")) for i, t in texts.items()}
    sizes, taken = Counter(), Counter()
    for i, n in size.items():
        sizes[source[i]] += n
        taken[source[i]] += got[i].taken
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * 9))
    target, free, left = {}, dict(weights), sum(sizes.values())
    while full := [s for s in free if left * free[s] / sum(free.values()) > 3 * sizes[s]]:
        for s in full:
            target[s] = 3 * sizes[s]
        left = sum(sizes.values()) - sum(target.values())
        free = {s: w for s, w in free.items() if s not in target}
    target |= {s: left * w / sum(free.values()) for s, w in free.items()}
    for i, r in got.items():
        assert (r.size, r.source_size) == (size[i], sizes[source[i]]) and r.target == pytest.approx(target[source[i]])
        assert r.taken <= 3 * r.size
    assert all(abs(taken[s] - target[s]) <= max(n for i, n in size.items() if source[i] == s) for s in sizes)


def test_shards(spark, folder, texts):
    types = ["doc_id bigint", "size bigint", "text_crc32 bigint", "law string", "shard int", "slot bigint", "grown_shard int"]
    got = result(spark, folder, queries.document_shards, types)
    slots, loads = defaultdict(list), Counter()
    for i, text in texts.items():
        data = (text or "").encode()
        assert got[i].size == len(data) + 1 and got[i].law == "bytes" and got[i].grown_shard is None
        assert got[i].text_crc32 == zlib.crc32(data)
        slots[got[i].shard].append(got[i].slot)
        loads[got[i].shard] += got[i].size
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Each cut is off by one text at most, and one text here is larger than a shard should be.
    assert max(loads.values()) - min(loads.values()) <= max(r.size for r in got.values())


def test_quality(spark, folder, texts):
    got = result(spark, folder, queries.document_quality, ["doc_id bigint", "held_out boolean", "score double", "predicted int"])
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    assert got.keys() == texts.keys()


def test_new_searches(spark, folder):
    negatives = queries.vector_negatives(spark, folder)
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert negatives.dtypes == [(n, "int" if n == "rank" else "bigint") for n in names]
    label = {i: (i % 4 + 1) % 10 if i % 7 == 0 else i % 4 for i in range(120)}
    for r in negatives.collect():
        assert r.anchor_id % 50 == 0 and label[r.anchor_id] == label[r.positive_id] != label[r.negative_id]
        assert 50 * r.positive_score <= 100 * r.negative_score <= 95 * r.positive_score
    near = queries.vector_neighbours(spark, folder)
    assert near.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    assert Counter(r.query_id for r in near.collect()) == {i: 20 for i in range(0, 120, 20)}


def test_proofs(spark, folder, texts):
    types = [f"{c} string" for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
    got = result(spark, folder, queries.document_proofs, ["doc_id bigint", *types, "verified boolean"])
    changed = {i for i, t in texts.items() if "\n" in (t or "") and zlib.crc32(str(i).encode()) % 2 == 0}
    assert {i for i, r in got.items() if not r.verified} == changed


def test_pipeline(spark, folder, texts):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    kept = corpus_pipeline.run(spark, folder).collect()
    copies = Counter(r.doc_id for r in kept)
    assert max(copies.values()) <= 3 and {r.shard for r in kept} <= set(range(16))
    # Of three equal texts one goes on at most, and the text with a benchmark passage doesn't.
    assert len({0, 150, 151} & set(copies)) <= 1 and next(i for i, t in texts.items() if BENCHMARK.upper() in (t or "")) not in copies
    assert all(r.text == texts[r.doc_id] for r in kept) and len(copies) > 60
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
