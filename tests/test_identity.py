import random
from itertools import combinations

from lectern import jobs
from tests.odd_tables import write_tables

# Synthetic speakers with intentional misspellings.
CREDITS = {
    "reef 1": ("Élvane Tormiquel", ["sea"]),
    "reef 2": ("ELVANE  TORMIQUEL", ["sea", "art"]),
    "reef 3": ("Élvane Tormiqel", ["art"]),
    "reef 4": ("Élvane Tormiquel", ["law"]),
    "stars 1": ("Sandrel Orvath", ["space"]),
    "stars 2": ("Sandrel Orvath & Kiv", ["space"]),
    "stars 3": ("Kiv And Sandrel Orvath", None),
    "bread 1": ("Sandrel Orvath", ["food"]),
    "bread 2": ("Sandrel Orvath", ["food"]),
    "twins": ("Marin Dovesk and Maria Dovesk", ["music"]),
    "taxes": ("Sandrel Orveth", ["money"]),
}
REGISTERED_NAMES = {
    "typo": "Élvane Tormiquell",
    "plain": "Sandrel Orvath",
    "new": "Zuvo",
    "blank": " ",
}


def test_merges_misspellings_but_not_namesakes_or_co_speakers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        talks=[
            {"_id": slug, "slug": slug, "speakers": credit, "tags": tags}
            for slug, (credit, tags) in CREDITS.items()
        ],
        speaker_names=[
            {"_id": key, "speakers": name} for key, name in REGISTERED_NAMES.items()
        ],
    )
    records_by_person = {}
    for row in jobs.speaker_identity_resolution(spark, data_dir).collect():
        records_by_person.setdefault((row.person_name, row.person_id), []).append(
            row.record_id
        )
    assert sorted(
        (name, sorted(ids)) for (name, _), ids in records_by_person.items()
    ) == [
        ("Kiv", ["stars 2", "stars 3"]),
        ("Maria Dovesk", ["twins"]),
        ("Marin Dovesk", ["twins"]),
        ("Sandrel Orvath", ["bread 1", "bread 2"]),
        ("Sandrel Orvath", ["plain", "stars 1", "stars 2", "stars 3"]),
        ("Sandrel Orveth", ["taxes"]),
        ("Zuvo", ["new"]),
        ("Élvane Tormiquel", ["reef 1", "reef 2", "reef 3", "reef 4", "typo"]),
    ]


def resolve_identities(spark, data_dir, credits):
    """Resolve speakers in (credit, tags) pairs and return person IDs keyed by (index, name)."""
    talks = [
        {"_id": str(n), "slug": str(n), "speakers": credit, "tags": tags}
        for n, (credit, tags) in enumerate(credits)
    ]
    resolved_df = jobs.speaker_identity_resolution(
        spark, write_tables(data_dir, talks=talks)
    )
    return {
        (int(row.record_id), row.name): row.person_id for row in resolved_df.collect()
    }


def test_co_speakers_are_not_merged_directly_or_transitively(spark, tmp_path):
    musicians = [
        (credit, ["music"])
        for credit in ("Marin Dovesk and Maria Dovesk", "Mari Dovesk")
    ]
    person_ids = resolve_identities(
        spark, tmp_path, [*musicians, ("René Zuvo and Rene Zuvo", ["law"])]
    )
    co_speaker_ids = {person_ids[0, "Marin Dovesk"], person_ids[0, "Maria Dovesk"]}
    assert len(co_speaker_ids) == 2 and person_ids[1, "Mari Dovesk"] in co_speaker_ids
    assert person_ids[2, "René Zuvo"] != person_ids[2, "Rene Zuvo"]


def test_precision_and_recall_on_synthetic_speakers(spark, tmp_path):
    """Of 300 synthetic speakers, 60 share a name with another; about 1 in 12 credits has a typo."""
    rng = random.Random(1)
    names = ["".join(rng.choices("abcdefghiklmnoprstuv", k=12)) for _ in range(270)]
    credits, true_ids = [], []
    for speaker_id, name in enumerate(names + names[:30]):
        speaker_tags = [f"narrow {tag}" for tag in rng.sample(range(2000), 4)]
        for _ in range(rng.randint(1, 8)):
            tags = (
                rng.sample(speaker_tags, 2)
                if rng.random() < 0.9
                else [f"stray {rng.random()}"]
            )
            tags += [f"broad {rng.randrange(400)}", *["popular"] * (rng.random() < 0.3)]
            typo_index = rng.randrange(12 * 12)
            credits.append((name[:typo_index] + name[typo_index + 1 :], tags))
            true_ids.append(speaker_id)

    def get_matching_pairs(labels):
        return {
            (a, b)
            for a, b in combinations(range(len(labels)), 2)
            if labels[a] == labels[b]
        }

    person_ids = resolve_identities(spark, tmp_path, credits)
    actual = get_matching_pairs([person_ids[key] for key in sorted(person_ids)])
    expected = get_matching_pairs(true_ids)
    assert len(actual & expected) >= 0.9 * len(actual)
    assert len(actual & expected) >= 0.95 * len(expected)
