import random

import pytest

from paxflow.llm import similarity_join


def _groups(sets):
    """The smallest id reachable by links, by comparing all pairs."""
    links = {i: {j for j in sets if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])} for i in sets}
    group = {}
    for start in sorted(sets):
        todo = [] if start in group else [start]
        while todo:
            i = todo.pop()
            if i not in group:
                group[i] = start
                todo += links[i]
    return group


def _changed(rng, words, share):
    return [f"x{rng.random()}" if rng.random() < share else w for w in words]


@pytest.mark.parametrize("share", [0.008, 0.02, 0.03])
def test_large_groups_and_chains_equal_all_pairs(spark, share):
    rng = random.Random(int(share * 1000))
    fresh = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [fresh(rng.randint(1, 300)) for _ in range(60)]
    # Copies of one text, each changed by chance: most are linked, some only through others, some not at all.
    base = fresh(200)
    texts += [_changed(rng, base, share) for _ in range(200)]
    # A chain: each text is a little different from the one before, its ends have nothing in common.
    link = fresh(120)
    for _ in range(60):
        link = link[3:] + fresh(3)
        texts.append(link)
    # Texts that share a passage and little else.
    passage = fresh(80)
    texts += [passage + fresh(rng.randint(5, 60)) for _ in range(80)]
    rng.shuffle(texts)
    sets = {i: {tuple(t[k : k + 4]) for k in range(max(1, len(t) - 3))} for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["component_id"] for r in similarity_join.linked_documents(docs).collect()}
    assert got == _groups(sets)
