"""A small edge-case dataset for tests. All data, including the malformed lines, is synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tasteloom.operators.factor_model import DEFAULT_RANK
from tasteloom.operators.features import ITEM_DIMS, USER_DIMS
from tasteloom.sources.dataset import SCHEMAS

NAN, INF = float("nan"), float("inf")
USERS = [*range(1, 57), 0, -7, 2**40, 2**63 - 1]
ITEMS = [*range(1, 37), 0, -3, 2**33, -(2**62)]
START = datetime(2025, 3, 3, tzinfo=UTC)
FILE_NAMES = ["a.csv", "B.csv", "007", "_two words+50%.csv", "größe/ü=1.csv"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write the tables to a `Dataset` folder as Parquet. Omitted tables are written with no rows."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (column, _ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(", "))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate tables with skewed keys (user 1 and item 1 each get a third of the rows) and many tied timestamps."""
    rng = np.random.default_rng(seed)

    def choice(values):
        return values[rng.integers(len(values))]

    def random_id(ids):
        return (
            None if rng.random() < 0.03 else 1 if rng.random() < 0.33 else choice(ids)
        )

    def random_timestamp():
        return (
            None
            if rng.random() < 0.04
            else START + timedelta(hours=12 * int(rng.integers(24)))
        )

    def make_ratings(seqs, users, items):
        values = [
            *[1.0, 2.0, 3.0, 3.3, 4.0, 4.5, 5.0] * 8,
            0.0,
            -1.0,
            10.0,
            None,
            NAN,
            INF,
            -INF,
        ]
        rows = [
            (
                seq,
                random_id(users),
                random_id(items),
                choice(values),
                random_timestamp(),
            )
            for seq in seqs
        ]
        return rows + rows[::15]

    def make_features(ids, dims):
        vectors = {
            id_: rng.normal(size=dims).round(3).tolist()
            for id_ in ids
            if id_ not in (20, 21)
        }
        base = vectors[2]
        vectors |= {
            3: base,
            4: [2 * x for x in base],
            5: [-x for x in base],
            6: [x + 0.01 for x in base],
        }
        updates = [
            (7, None),
            (8, []),
            (9, [0.0] * dims),
            (10, base[1:]),
            (11, base * 2),
            (None, base),
            (15, base[::-1]),
        ]
        updates += [
            (id_, [invalid_value, *base[1:]])
            for id_, invalid_value in ((12, None), (13, NAN), (14, -INF))
        ]
        return [
            (3 * seq, *row)
            for seq, row in enumerate([(16, None), *vectors.items(), *updates])
        ]

    def make_factors(ids):
        vectors = {
            id_: rng.normal(0.5, 0.4, DEFAULT_RANK).round(2).tolist()
            for id_ in ids
            if id_ % 6 != 5
        }
        edge_case_vectors = {
            7: [],
            8: [1.0] * 11,
            9: [NAN] * DEFAULT_RANK,
            10: [None] * DEFAULT_RANK,
            12: [0.0] * DEFAULT_RANK,
        }
        return list(
            (vectors | edge_case_vectors | {3: vectors[2], 4: vectors[2]}).items()
        )

    def assign_to_files(lines):
        return [
            (7 * int(seq), choice(FILE_NAMES), line)
            for seq, line in zip(rng.permutation(len(lines)), lines)
        ]

    def format_values(vector):
        return [
            choice(["{}", " {}\t", "{:e}"]).format(x) if x is not None else ""
            for x in vector or []
        ]

    # User 70 rated only item 5, and item 70 was rated only by user 5. The features of ID 5 negate those of ID 2.
    negative_similarity_ratings = [(5001, 70, 5, 4.0, START), (5002, 5, 70, 2.0, START)]
    ratings = (
        make_ratings(
            range(0, 3000, 2), USERS[:50] + USERS[-4:], ITEMS[:30] + ITEMS[-4:]
        )
        + negative_similarity_ratings
    )
    conflicting_ratings = [
        (seq, user, item, 2.5, timestamp)
        for seq, user, item, _, timestamp in ratings[1400:1440]
    ]
    requests = [
        (random_id([*USERS, 99]), random_id([*ITEMS, 99]), random_timestamp())
        for _ in range(700)
    ]
    malformed_lines = [
        "",
        " ",
        "user,item,rating",
        "1,2",
        "1,,3",
        "1;2;3",
        '"1",2,3',
        "1,2,nan",
        "1,2,1e999",
        "1,2,4d",
    ]
    malformed_lines += [
        "1.0,2,3",
        "1,2,0x1p3",
        "٣,2,3",
        f"{2**63},2,3",
        "1,2,.",
        "1,2,3\r",
        "1,2,3 ",
        "1 1,2,3",
    ]
    edge_case_lines = [
        "+1,-3,.5",
        " 2\t, 0003 ,4. ",
        "3,4,-3.5e0,a\rremark,,",
        f"{-(2**63)},{'0' * 40}2,1E+0",
    ]
    invalid_names = [
        "",
        "123",
        "1.2.jpg",
        "a_b_12.jpg",
        "img_1_2.jpg",
        ".jpg",
        f"{2**63}.jpg",
        "12.j_g",
        "1 .jpg",
    ]
    return {
        "ratings": ratings,
        "new_ratings": make_ratings(
            [*range(1, 3000, 60), *range(6000, 6400)], USERS, ITEMS
        )
        + conflicting_ratings,
        "user_features": make_features(USERS, USER_DIMS),
        "item_features": make_features(ITEMS, ITEM_DIMS),
        "stored_user_factors": make_factors(USERS),
        "stored_item_factors": make_factors(ITEMS),
        "rating_requests": [
            (i, *row)
            for i, row in enumerate([*requests, (70, 2, START), (2, 70, START)])
        ],
        "item_pairs": [
            (i, random_id([*ITEMS, 99]), random_id(ITEMS)) for i in range(300)
        ]
        + [(300, 2, 5), (301, 2, 4)],
        "rating_lines": assign_to_files(
            [f"{row[1]},{row[2]},{row[3]}" for row in ratings]
            + malformed_lines
            + edge_case_lines
        ),
        "user_feature_lines": assign_to_files(
            [
                ",".join([*format_values(vector), f"{id_}.jpg"])
                for _, id_, vector in make_features(USERS, USER_DIMS)
            ]
            + [f"1,2,{name}" for name in [*invalid_names, "me_12.jpg", " +0031. "]]
        ),
        "item_feature_lines": assign_to_files(
            [
                ",".join([f"v1.2/写真_{id_}.png", *format_values(vector)])
                for _, id_, vector in make_features(ITEMS, ITEM_DIMS)[::-1]
            ]
            + [f"{name},1,2" for name in [*invalid_names, "0031.jpg", "_32."]]
        ),
    }
