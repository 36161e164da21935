"""Test site name matching against a brute-force pairwise comparison. All names are synthetic."""

import re
from itertools import combinations
from random import Random
from string import punctuation, whitespace

from tallymill.jobs.site_matching import SITE_MASTERS, match_duplicate_sites
from tallymill.operators import edit_distance
from tallymill.operators.edit_distance import find_fuzzy_matches
from tallymill.sources.workspace import materialize
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, on


def distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def find_matching_pairs(names, max_edits=2, chars_per_edit=5):
    for (left_id, left_name), (right_id, right_name) in combinations(
        sorted(names.items()), 2
    ):
        max_distance = min(
            max_edits, min(len(left_name), len(right_name)) // chars_per_edit
        )
        if left_name and abs(len(left_name) - len(right_name)) <= max_distance:
            if (edits := distance(left_name, right_name)) <= max_distance:
                yield left_id, right_id, edits


def brute_force_site_matches(sites):
    separator_pattern = f"[{re.escape(punctuation + whitespace)}]+"
    names = {
        n: re.sub(separator_pattern, " ", (name or "").lower()).strip(" ")
        for n, name, _ in sites
    }
    sort_keys = {n: (opened_on is None, opened_on, n) for n, _, opened_on in sites}
    matches = {n: [] for n in names}
    groups = {n: {n} for n in names}
    for left_id, right_id, edits in find_matching_pairs(names):
        matches[left_id].append((edits, right_id))
        matches[right_id].append((edits, left_id))
        groups |= dict.fromkeys(merged := groups[left_id] | groups[right_id], merged)
    for n, site_matches in matches.items():
        edits, nearest_id = min(site_matches, default=(None, None))
        yield n, len(site_matches), nearest_id, edits, len(groups[n]), min(
            groups[n], key=sort_keys.get
        )


def add_typos(random, name, edits):
    for _ in range(edits):
        pos = random.randrange(len(name) + 1)
        name = (
            name[:pos]
            + random.choice(["", *"abé北😀"])
            + name[pos + random.randrange(2) :]
        )
    return name


def test_assigns_groups_and_masters_and_rerun_overwrites_them(
    spark, tables, output_dir
):
    random = Random(1)
    base_names = [
        "Abba",
        "Bé-Ba",
        "North  Gate",
        " Alba, Bay 北",
        "a" * 12,
        "Bana\tBaba (East) " * 9,
    ]
    names = [
        add_typos(random, base_name, random.randrange(4))
        for base_name in base_names
        for _ in range(14)
    ]
    names += [None, None, "", " .,", "x", "X!", "é gate", "é gate", *["Depot"] * 40]
    dates = [None, on("01-01"), on("01-02")]
    random.shuffle(names)
    sites = [(n, name, random.choice(dates)) for n, name in enumerate(names)]
    rows = [dict(zip(("site_id", "site_name", "opened_on"), site)) for site in sites]
    matched_df = match_duplicate_sites(spark, tables(sites=rows), output_dir)
    assert_same_rows(matched_df, brute_force_site_matches(sites))

    match_duplicate_sites(spark, tables(sites=[{"site_id": 7}]), output_dir)
    assert_same_rows(
        SITE_MASTERS.at(spark, output_dir).read(), [(7, 0, None, None, 1, 7)]
    )


def materialize_texts(spark, names):
    return materialize(create_df(spark, names.items(), "id bigint, text string"))


def test_splitting_oversized_buckets_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "BUCKET_TEXTS", 2)
    random = Random(2)
    names = dict(
        enumerate(sorted({add_typos(random, "abéaba😀bab", n % 6) for n in range(300)}))
    )
    assert_same_rows(
        find_fuzzy_matches(materialize_texts(spark, names), 3, 3),
        find_matching_pairs(names, 3, 3),
    )


def test_templated_names_avoid_all_pairs_comparison(spark, monkeypatch):
    def spy_on_candidates(entries, find_candidates=edit_distance._candidates):
        candidate_counts.append(
            (pairs_df := materialize(find_candidates(entries))).count()
        )
        return pairs_df

    random, candidate_counts = Random(3), []
    monkeypatch.setattr(edit_distance, "_candidates", spy_on_candidates)
    names = {
        n: f"corner shop number {random.getrandbits(48):012x}" for n in range(3000)
    }
    names[3000] = names[5][1:-1]
    assert_same_rows(
        find_fuzzy_matches(materialize_texts(spark, names), 2, 5), [(5, 3000, 2)]
    )
    assert candidate_counts[0] < 10 * len(names)
