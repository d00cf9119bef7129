"""SimHash groups against a comparison of all pairs."""

import re

import numpy as np
from xxhash import xxh64_intdigest

from vitalspark.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def near_points(rng, centres, around):
    """Random centres, and points that differ from them in up to four bits."""
    points = [rng.integers(0, 2**63, centres, dtype=np.uint64)]
    for _ in range(around):
        flips = (np.uint64(1) << rng.integers(0, 64, (4, centres), dtype=np.uint64)) * rng.integers(0, 2, (4, centres), dtype=np.uint64)
        points.append(points[0] ^ np.bitwise_xor.reduce(flips))
    return np.unique(np.concatenate(points))


def plain_groups(prints, ids):
    """The lowest id reachable from each place, by comparing everything with everything."""
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    lowest, before = np.array(ids), None
    while before is None or (before != lowest).any():
        before, lowest = lowest, np.where(near, lowest, max(ids)).min(1)
    return lowest.tolist()


def test_trees_find_all_pairs_within_their_shards():
    prints = near_points(np.random.default_rng(3), 30, 20)
    shard = np.arange(len(prints)) % 3
    found = simhash.search_trees(prints, simhash.build_trees(prints, shard), prints, shard)
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 3) & (shard[:, None] == shard)
    assert sorted(zip(*map(np.ndarray.tolist, found))) == sorted(map(tuple, np.argwhere(near).tolist()))


def test_links_connect_all_near_fingerprints(spark, monkeypatch):
    """Shards larger than one tree are cut up, and chains of links are followed to their ends."""
    monkeypatch.setattr(simhash, "TREE_SIZE", 8)
    prints = near_points(np.random.default_rng(4), 12, 60)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints.view(np.int64).tolist()], "print bigint")).collect()
    place = {p: i for i, p in enumerate(prints.view(np.int64).tolist())}
    group = list(range(len(prints)))
    for _ in range(len(prints)):
        before = list(group)
        for a, b in links:
            group[place[a]] = group[place[b]] = min(group[place[a]], group[place[b]])
        if group == before:
            break
    assert group == plain_groups(prints, list(range(len(prints))))


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HASHED_AT_ONCE", 100)
    words = [f"w{i}" for i in range(1000)]
    texts = [None, "", " \n", "One", "one", "ONE two", "É é", "a b c", "a b c a b c", " ".join(words), " ".join([*words, "more"]), "x " * 50_000]
    rows = [(i, t, "print") for i, t in enumerate(texts)] + [(None, "one", "group"), (9, " ".join(words), "x")]
    got = simhash.fingerprint_groups(spark.createDataFrame(rows, "doc_id bigint, text string, group string")).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    lowest = plain_groups(np.array(list(prints.values()), np.uint64), list(prints))
    expected = [(i, f"{p:016x}", low) for (i, p), low in zip(prints.items(), lowest)]
    expected += [(None, f"{prints[3]:016x}", lowest[3]), expected[9]]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_no_documents(spark):
    assert simhash.fingerprint_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
