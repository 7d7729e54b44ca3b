"""A small synthetic dataset in which nearly every row is an edge case.

Values have low cardinality, so ties, duplicates, hot keys and policyholder changes are common.
All people, numbers and malformed records are invented for the tests.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from policylake.schemas import POLICY_FIELDS
from policylake.sources.dataset import SCHEMAS, table_path

TEXT_VALUES = {
    "first_name": ["Ann", " ann ", "Bo", "Zoë", "", None],
    "last_name": ["Lee", "LEE ", "Lea", "Leeds", "Li", "Léé", 'O"Neil, Jr.', " ", None],
    "ssn": [
        *(f"900-00-{n:04d}" for n in range(60)),
        "900000001",
        "12",
        "-",
        "12\n",
        "x",
        None,
    ],
    "email": [
        *(f"u{n}@example.com" for n in range(60)),
        "U1@Example.com",
        "a@b",
        " ",
        "",
        None,
    ],
    "phone": ["(555) 010-0000", "5550100001", "n/a", " ", "\t", "", None],
    "address": [" 1 Main St ", "C:\\home", "NULL", "Null", "", None],
    "city": [
        "Alton",
        " Alton",
        "ALTON",
        "Bry",
        "Cé",
        "Dun",
        "Eye",
        "Fox",
        "😀",
        "\uffee",
        "",
        None,
    ],
    "state": ["TX", "tx ", "CA", "\u00a0CA", "", None],
    "zip": ["01000", " 01000", "1000", "", None],
    "policy_type": ["AUTO", "auto ", "HOME", "Home", "LIFE", "", None],
    "payment_frequency": ["MONTHLY", " annual", None],
    "renewal_flag": ["Y", "n", None],
    "policy_status": ["ACTIVE", " active", "\tACTIVE", "CANCELLED", "expired", None],
    "marital_status": ["single", None],
    "agent_id": ["A1", "A1", "A1", "a1", "", None, *(f"A{n}" for n in range(2, 14))],
    "agency_name": [" First ", "Second", None],
    "agency_region": ["EAST", " east", "WEST", "North", "", None],
    "claim_status": ["CLOSED", " settled ", "Paid", "OPEN", "REOPENED", "", None],
    "report_channel": ["web", "WEB ", "Phone", None],
    "claim_type": ["FIRE", " fire", "THEFT", None],
}
AMOUNTS = [
    "0.01",
    "0.02",
    "199.99",
    "1000.00",
    "1000.00",
    "1000.01",
    "100000.00",
    "100000.01",
]
EDGE_CASE_AMOUNTS = ["1,200.505", " 7 ", "1e3", ".5", "5.", "0.004", "0", "-5"]
EDGE_CASE_AMOUNTS += ["$5", "NaN", "1e10", "\t5", ""]
EDGE_CASE_DATES = ["2/3/2025", "9-fEb-2025", " 2025-01-05 ", "2025-01-05T23:59-05:00"]
EDGE_CASE_DATES += ["2025-02-30", "2025", ""]
NOTICE_TIMESTAMPS = [
    "2025-07-01",
    "2025-07-08T02:00",
    "2025-08-01 00:00:00.1234567",
    "2025-11-01T10:00:00+02:00",
    "2026-01-20T10:00:00Z",
    "2024-01-01T00:00:00",
]
LOAD_TIMESTAMPS = [
    datetime(2025, 7, 1),
    datetime(2025, 7, 8, 2),
    datetime(2025, 7, 22, 2),
    datetime(2025, 7, 22, 2, 0, 0, 1),
    datetime(2025, 8, 1),
    datetime(2025, 10, 30),
    datetime(2025, 11, 1),
    datetime(2026, 1, 1),
    datetime(2026, 1, 20),
    datetime(2026, 2, 1),
]
POLICY_LOAD_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2025, 6, 1),
    datetime(2025, 9, 1),
]
MALFORMED_CLAIMS = [
    '["C1"]',
    '"end"',
    "null",
    '{"claim_id": "C1"} trailing',
    '{"claim_id": "C1"}]',
    '{"claim_id": "C1",}',
    "{'claim_id': 'C1'}",
    '{"claim_id": "C1", "claim_id": "C2"}',
    '{"claim_id": "C1", "notes": [{"a": 1, "a": 2}]}',
    '{"claim_id": "C1", "total_paid": NaN}',
    '{"a.b": 1, "a": {"b": 2.5, "c": {"d": null}}, "": []}',
    '{"claim_id": "C',
    "1, 2",
    "\t",
]


class EdgeCaseGenerator(random.Random):
    def key(self, prefix, cardinality):
        """Return a skewed random key: a third of all calls return the same hot key."""
        return f"{prefix}{1 if self.random() < 1 / 3 else self.randrange(cardinality)}"

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.07 else default

    def day(self):
        return date(2024, 12, 2) + timedelta(
            days=self.choice([0, 1, 30, 31, 32, 61, 62, 211, 212])
        )

    def texts(self):
        return {name: self.choice(choices) for name, choices in TEXT_VALUES.items()}

    def book_policy(self, index):
        effective_date = self.day()
        return self.texts() | {
            "policy_number": f"P{index}",
            "customer_id": self.key("U", 70),
            "effective_date": effective_date,
            "expiration_date": effective_date
            + timedelta(self.mostly(self.choice([1, 30, 365]), 0, -9)),
            "annual_premium": Decimal(
                self.mostly(self.choice(AMOUNTS), "0.00", "-75.25")
            ),
            "source_file": "old.csv",
            "load_timestamp": self.choice(POLICY_LOAD_TIMESTAMPS),
        }

    def raw_policy(self):
        row = self.book_policy(0)
        return row | {
            "policy_number": self.mostly(self.key("P", 240), None, "", "p1"),
            "customer_id": self.mostly(self.key("U", 110), None, ""),
            "effective_date": self.mostly(
                str(row["effective_date"]), None, *EDGE_CASE_DATES
            ),
            "expiration_date": self.mostly(
                str(row["expiration_date"]), None, *EDGE_CASE_DATES
            ),
            "annual_premium": self.mostly(
                self.choice(AMOUNTS), None, *EDGE_CASE_AMOUNTS
            ),
            "file_name": self.choice(["a.csv", "b.csv"]),
            "load_timestamp": self.choice(LOAD_TIMESTAMPS),
        }

    def book_claim(self, index):
        return self.texts() | {
            "claim_id": f"C{index}",
            "policy_number": self.key("P", 260),
            "customer_id": self.key("U", 130),
            "incident_date": self.day(),
            "fnol_datetime": datetime.fromisoformat(f"{self.day()} 12:00"),
            "total_incurred": Decimal(
                self.mostly(self.choice(AMOUNTS), "0.00", "-0.05")
            ),
            "total_paid": Decimal(self.choice(AMOUNTS)),
            "source_file": "old.json",
            "load_timestamp": self.choice(POLICY_LOAD_TIMESTAMPS),
        }

    def document(self):
        claim = self.book_claim(0)
        address = {name: claim[name] for name in ("city", "state", "zip")}
        fields = {
            "claim_id": self.mostly(self.key("C", 220), None, "", 7, True),
            "policy_number": self.mostly(claim["policy_number"], None, ""),
            "customer_id": self.mostly(claim["customer_id"], None, ""),
            "incident_date": self.mostly(
                str(claim["incident_date"]), None, *EDGE_CASE_DATES
            ),
            "fnol_datetime": self.mostly(
                self.choice(NOTICE_TIMESTAMPS), "2025-07-01T24:00", "7/1/2025"
            ),
            "status": claim["claim_status"],
            self.mostly("report_channel", "Report_Channel"): claim["report_channel"],
            "claim_type": claim["claim_type"],
            "total_incurred": self.mostly(
                self.choice([*AMOUNTS, 12.5, 3]), None, *EDGE_CASE_AMOUNTS
            ),
            "total_paid": self.choice([0, 1e-7, "1,000.00"]),
            "address": self.choice(
                [address, {"city": None, "zip": 1000}, "Alton TX", None]
            ),
            "structured_address": self.choice([{"city": "Bry", "state": "ca"}, None]),
        }
        shuffled_fields = dict(self.sample(list(fields.items()), len(fields)))
        return self.mostly(
            json.dumps(shuffled_fields, ensure_ascii=self.random() < 0.5),
            *MALFORMED_CLAIMS,
        )

    def raw_claim(self):
        file_name = self.choice(["a.json", "b.json"])
        raw_json = self.document()
        return {
            "raw_data": raw_json,
            "file_name": file_name,
            "load_timestamp": self.choice(LOAD_TIMESTAMPS),
        }

    def csv_line(self, columns):
        def format_field(text):
            if text is None:
                return self.choice(["", '""', "NULL", ' "null"\t'])
            text = text.replace("\n", "")
            quoted = '"' + text.replace('"', '""') + '"'
            variants = [text, f"\t{text} ", quoted, f" {quoted} "]
            return quoted if "," in text else self.choice(variants)

        row = self.raw_policy()
        line = ",".join(
            format_field(row.get(name.lower(), 'a 5" pipe')) for name in columns
        )
        return self.mostly(
            line, line + ",", line[:30], line + ',"open, ""still""', "", "  ", "\t"
        )

    def policy_stage(self):
        shuffled_columns = [name.upper() for name in self.sample(POLICY_FIELDS, 21)]
        headers = {
            "plain.csv": POLICY_FIELDS,
            "odd name+%20/é:*.csv": [*shuffled_columns, "Extra", "", "state"],
            "_hidden.csv.gz": POLICY_FIELDS,
        }
        files = {
            name: [", ".join(columns), *(self.csv_line(columns) for _ in range(60))]
            for name, columns in headers.items()
        }
        files |= {"header only.csv": ['"zip"'], "blank header.csv": [" ", "P1,U1"]}
        return [
            *to_stage_rows(files),
            {"file_name": "headless.csv", "line_no": 2, "line_text": "zip"},
        ]

    def notices(self):
        policy_numbers = [None, "p1", " P2", *(f"P{n}" for n in range(170))]
        cancellation_dates = [
            None,
            *(date(2024, 1, 1) + timedelta(n) for n in range(0, 800, 20)),
        ]
        return [
            {
                "notice_id": n,
                "policy_number": self.choice(policy_numbers),
                "prior_policy_number": self.choice(policy_numbers),
                "cancellation_date": self.choice(cancellation_dates),
                "load_timestamp": self.choice(LOAD_TIMESTAMPS),
            }
            for n in range(300)
        ]

    def prior_dimension(self, name, prefix, count):
        audit_timestamps = {
            "created_at": datetime(2023, 1, 1),
            "updated_at": datetime(2024, 12, 31),
        }
        return [
            self.texts()
            | audit_timestamps
            | {f"{name}_key": 3 * n + 1, f"{name}_id": f"{prefix}{n}"}
            for n in range(0, count, 2)
        ]


def to_stage_rows(lines_by_file):
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def generate_edge_case_tables(seed):
    generator = EdgeCaseGenerator(seed)
    policies = [generator.raw_policy() for _ in range(600)]
    claims = [generator.raw_claim() for _ in range(600)]
    redelivered_policies = [
        row | {"load_timestamp": LOAD_TIMESTAMPS[-2]} for row in policies[:40]
    ]
    documents = [generator.document() for _ in range(60)]
    roles = [
        ("Admin_01", "R_ADMIN"),
        ("insight_01", "r_admin"),
        ("INSIGHT_02", "R_ANALYTICS"),
        ("insight_02", "R_REGIONAL_ANALYST"),
        *[("analyst_03", "R_REGIONAL_ANALYST")] * 2,
        ("unmapped", "R_REGIONAL_ANALYST"),
        ("visitor_01 ", "R_ADMIN"),
    ]
    regions = [("ANALYST_03", region) for region in ("east", "EAST", " WEST", "", None)]
    regions += [(None, "WEST"), ("visitor_01", "EAST"), ("insight_02", "WEST")]
    return {
        "policy_stage": generator.policy_stage(),
        "claim_stage": to_stage_rows(
            {
                "a b.json": [*documents, "", *documents[:3]],
                ".b": MALFORMED_CLAIMS,
                "blank.json": [" "],
            }
        ),
        "policies_raw": policies + policies[:30] + redelivered_policies,
        "claims_raw": claims + claims[:30],
        "policy_book": [generator.book_policy(n) for n in range(160)],
        "claim_book": [generator.book_claim(n) for n in range(160)],
        "prior_dim_customer": generator.prior_dimension("customer", "U", 90),
        "prior_dim_agent": generator.prior_dimension("agent", "A", 20),
        "user_roles": [{"user_name": user, "role_name": role} for user, role in roles],
        "user_region_map": [
            {"user_name": user, "agency_region": region} for user, region in regions
        ],
        "policy_cancellations": generator.notices(),
        "policy_renewals": generator.notices(),
    }


def write_dataset(dataset_dir, tables):
    """Write a Parquet dataset from lists of dicts. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, table_path(dataset_dir, name))
    return str(dataset_dir)
