"""Tests that tag merging matches an all-pairs comparison, even when many tags share a word or spelling key."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

from tallydock.learning import vocabulary
from tallydock.session import create_report_df
from tests.support import collect_sorted_rows


def generate_near_duplicate_replies():
    """Return (description words, tag) pairs. The replies and their misspellings are synthetic."""
    rng = random.Random(3)
    replies = [(["plain"], "misc")] * 3000
    for letter in "bcdefghijklmnopq":
        replies += [
            (
                ["rain", "wind", "fold", *(letter * n for n in range(3, 8))],
                f"{letter * 4}gear",
            )
        ] * 10
        replies += [([f"{letter}thing"], f"{letter}ant")] * 9
    replies += [
        (["rain", "wind", "fold"], tag) for tag in ["umbrella"] * 6 + ["brolly"] * 5
    ]
    replies += [(["wish"], tag) for tag in ["want"] * 3 + ["zant"]]
    for i in range(60):
        topic_words = [f"{'uvw'[i % 3]}topic{letter}" for letter in "abcdefgh"]
        replies += [
            (rng.sample(topic_words, rng.randint(2, 7)), f"tag{i}")
            for _ in range(rng.randint(3, 12))
        ]
    return replies


def is_one_edit_apart(a, b):
    if len(a) != len(b):
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
    transpositions = (a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1))
    return sum(x != y for x, y in zip(a, b, strict=True)) == 1 or b in transpositions


def brute_force_merge_tags(replies):
    tag_counts = Counter(tag for _, tag in replies)
    pair_counts = Counter((tag, word) for words, tag in replies for word in words)
    base_rates = {
        word: n / len(replies)
        for word, n in Counter(word for words, _ in replies for word in words).items()
    }
    weights = defaultdict(dict)
    for (tag, word), n in pair_counts.items():
        base_rate = base_rates[word]
        if n >= 3 and n / tag_counts[tag] - base_rate > 4 * math.sqrt(
            base_rate * (1 - base_rate) / tag_counts[tag]
        ):
            weights[tag][word] = (n / tag_counts[tag] - base_rate) * -math.log(
                base_rate
            )

    def score_tag(tag, reference):
        return sum(
            weight * (pair_counts[tag, word] / tag_counts[tag] - base_rates[word])
            for word, weight in weights[reference].items()
        )

    merge_candidates = defaultdict(list)
    for a, b in permutations(tag_counts, 2):
        if not weights[b] or (-tag_counts[a], a) < (-tag_counts[b], b):
            continue
        scores = [
            score_tag(tag, reference) / score_tag(reference, reference)
            for tag, reference in [(a, b), (b, a)]
            if weights[reference]
        ]
        is_typo = (
            (a + b).isalpha()
            and tag_counts[b] >= vocabulary.TYPO_RATIO * tag_counts[a]
            and is_one_edit_apart(a, b)
        )
        is_synonym = (
            weights[a]
            and tag_counts[a] >= vocabulary.SYNONYM_MIN_USES
            and min(scores) >= vocabulary.SYNONYM_AGREEMENT
        )
        if is_synonym or (is_typo and scores[0] >= vocabulary.TYPO_AGREEMENT):
            merge_candidates[a].append((is_typo, round(min(scores), 9), b))

    def find_root(tag):
        return (
            find_root(max(merge_candidates[tag])[2]) if merge_candidates[tag] else tag
        )

    ranked_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], len(tag), tag))
    return {
        tag: next(other for other in ranked_tags if find_root(other) == find_root(tag))
        for tag in tag_counts
    }


def test_merge_tags_matches_brute_force_with_skewed_blocking_keys(spark, monkeypatch):
    replies = generate_near_duplicate_replies()
    expected = brute_force_merge_tags(replies)
    assert (expected["brolly"], expected["zant"]) == ("umbrella", "want")
    rows = [(" ".join(words), tag) for words, tag in replies]
    df = create_report_df(spark, rows, "description string, llm_tags string")
    # Use a small block size so that even this small set of tags crosses block boundaries.
    monkeypatch.setattr(vocabulary, "_BLOCK_FORMS", 4)
    actual = dict(
        collect_sorted_rows(vocabulary.merge_tags(df).select("tag", "canonical_tag"))
    )
    assert [
        tag for tag in expected | actual if actual.get(tag) != expected.get(tag)
    ] == []
