"""Benchmark passages in texts, against a search that lays every item at every place."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from deskpulse.llm.decontamination import BLOCK_TOKENS, find_leaks


def _leaks(spark, texts, items):
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    return Counter(map(tuple, find_leaks(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()))


def _laid_everywhere(texts, items, overlap=13, agreement=0.8):
    found = Counter()
    for doc, text in texts:
        for item, passage in items:
            words, wanted = text.split(), passage.split()
            width, best = min(overlap, len(wanted)), 0
            for offset in range(width - len(wanted), len(words) - width + 1):
                same = [words[offset + i] == w for i, w in enumerate(wanted) if 0 <= offset + i < len(words)]
                if any(sum(same[at:at + width]) >= agreement * width for at in range(len(same) - width + 1)):
                    best = max(best, sum(same))
            if best:
                found[doc, item, len(wanted), best] += 1
    return found


def test_found_however_the_accepted_changes_lie(spark):
    lengths, texts = [1, 3, 5, 8, 9, 10, 12, 13, 15], []
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n))) for n in lengths]
    for _, item in items:
        words = item.split()
        for n in range(4):
            for changed in combinations(range(len(words)), min(n, len(words))):
                texts.append((len(texts), " ".join(["x", *("other" if i in changed else w for i, w in enumerate(words)), "y"])))
    assert _leaks(spark, texts, items) == _laid_everywhere(texts, items)


def test_found_across_blocks_cut_off_and_in_copies(spark):
    random.seed(4)
    filler = [f"f{i}" for i in range(3 * BLOCK_TOKENS)]
    item = [f"w{i}" for i in range(60)]
    texts = [(7, " ".join(filler[:BLOCK_TOKENS - at] + [w if random.random() < 0.9 else "other" for w in item] + filler[:5])) for at in (0, 1, 6, 12, 13, 47, 60)]
    texts += [(8, " ".join(item[20:] + filler)), (9, " ".join(filler + item[:30])), (9, " ".join(item[:9] + filler))]
    items = [(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(filler[BLOCK_TOKENS - 100:2 * BLOCK_TOKENS + 50]))]
    assert _leaks(spark, texts, items) == _laid_everywhere(texts, items)


def test_a_passage_that_most_texts_hold(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    texts = [(i, f"{passage} t{i}" if i % 3 else f"t{i}") for i in range(3000)]
    assert _leaks(spark, texts, [(1, passage)]) == Counter({(i, 1, 20, 20): 1 for i in range(3000) if i % 3})
