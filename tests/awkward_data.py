"""Small synthetic tables covering the data quality issues found in real feeds.

Timestamps fall on and around the boundaries of every window the jobs use. Keys are skewed: one sender and
one recipient each account for a third of the transfers. Every nullable column contains some nulls.
"""

from datetime import UTC, datetime, timedelta
from random import Random

from riskframe.functions.times import DAY, HOUR, MINUTE, WEEK

WINDOW_DURATIONS = (0, 5 * MINUTE, 30 * MINUTE, HOUR, 12 * HOUR, DAY, WEEK, 30 * DAY)
INVALID_TIMESTAMPS = (
    "not set",
    "2026-02-30 10:00:00",
    "14/03/2026 09:30",
    "2026-03-14 25:00:00",
    "",
)
USER_IDS = ("U1", "U2", "U3", "U4", "U5", "U6", "Ü7", "\U0001f600", "\uffee", "same")
RECIPIENT_IDS = ("R1", "R2", "R3", "R4", "R5", "same")
DEVICE_IDS = ("d1", "d1", "d2", "d3", "D1", "x" * 1200 + "a", "x" * 1200 + "b")
IP_ADDRESSES = ("GB.1.1.1",) * 6 + (
    "US.2.2.2",
    "NA.3.3.3",
    "gb.1.1.1",
    "unknown",
    "::1",
    ".9",
)
AMOUNTS = (
    2.5,
    2.5,
    4.25,
    9.99,
    1.01,
    10.0,
    899.99,
    900.0,
    950.5,
    999.99,
    1000.0,
    0.0,
    -2.5,
    120.1,
    75_000.0,
)
SPAM_WORDS = ("WIN", "cash!", "£5", "prize", "call", "now", "ÉTÉ")
NON_SPAM_WORDS = ("ok", "home", "i'm", "call", "now", "été", "-", "win")
SEPARATORS = (" ",) * 12 + ("  ", "\t", "\r\n", "\u00a0", "\u0085", "\u001f", "\u2003")

_BASE_TIMESTAMPS = (
    datetime(2026, 2, 28, 23),
    datetime(2026, 2, 28, 23),
    datetime(2026, 5, 2),
)


class _EdgeCaseDataGenerator(Random):
    def one_of(self, *choices: object) -> object:
        return None if self.random() < 0.04 else self.choice(choices)

    def account(self, known_ids: tuple[str, ...]) -> str | None:
        return (
            known_ids[0]
            if self.random() < 1 / 3
            else self.one_of(
                *known_ids[1:], known_ids[1].lower(), known_ids[1] + " ", ""
            )
        )

    def moment(self) -> datetime:
        if self.random() < 0.02:
            return datetime(1969, 12, 31, 23, 59, 59)
        return self.choice(_BASE_TIMESTAMPS) + timedelta(
            seconds=self.choice(WINDOW_DURATIONS) + self.choice((-1, 0, 0, 1))
        )

    def time_text(self) -> str | None:
        if self.random() < 0.04:
            return self.choice(INVALID_TIMESTAMPS)
        return self.one_of(
            self.moment().isoformat(self.choice("  T"))
            + self.choice(("", "", ".001", ".999"))
        )

    def instant(self) -> datetime:
        return self.moment().replace(tzinfo=UTC, microsecond=self.choice((0, 999_999)))

    def user(self, user_id: str) -> dict:
        return {
            "user_id": user_id,
            "signup_ts": self.time_text(),
            "residence_country": self.choice(("GB", "GB", "NA", None)),
            "birth_year": self.one_of(0, 1929, 1930, 2013, 2014),
            "kyc_level": self.one_of("standard", "Standard\u00a0", "enhanced"),
            "kyc_verified_ts": self.time_text(),
            "signup_channel": self.one_of("browser", " browser"),
            "phone_country": self.one_of("GB", "NA"),
        }

    def recipient(self, recipient_id: str) -> dict:
        return {
            "recipient_id": recipient_id,
            "created_ts": self.time_text(),
            "receive_country": self.one_of("KE", "NA"),
            "payout_method": self.one_of("airtime", "airtme"),
            "account_masked": self.one_of("****0001"),
        }

    def transfer(self, transaction_id: str | None) -> dict:
        return {
            "transaction_id": transaction_id,
            "user_id": self.account(USER_IDS),
            "recipient_id": self.account(RECIPIENT_IDS),
            "created_ts": self.time_text(),
            "send_amount": self.one_of(*AMOUNTS),
            "send_currency": self.one_of("GBP", "GBP", "gbp"),
            "receive_amount": self.one_of(400.0, 680.0, 0.0),
            "receive_currency": self.one_of("KES", "NAD"),
            "fx_rate": self.one_of(160.0, 160.0, 161.5, 158.25, 130.0, 200.0, 0.0),
            "fee_amount": self.one_of(0.0, 0.79, 1.49, -1.0),
            "payment_method": self.one_of("card"),
            "payout_method": self.one_of("airtime"),
            "device_id": self.one_of(*DEVICE_IDS),
            "ip_address": self.one_of(*IP_ADDRESSES),
            "status": self.one_of(
                "completed", "completed", "failed", "Failed", "pending"
            ),
            "decline_reason": self.choice(
                (None, None, None, "low_balance", 'said "no",\nthen hung up ')
            ),
        }

    def login(self) -> dict:
        return {
            "user_id": self.account(USER_IDS),
            "login_ts": self.time_text(),
            "device_id": self.one_of(*DEVICE_IDS),
            "ip_address": self.one_of(*IP_ADDRESSES),
            "os": self.one_of("droid", "desktop"),
            "login_success": self.one_of(0, 0, 0, 1, 1, 1, 2),
            "auth_method": self.one_of("face"),
        }

    def text(self, is_spam: bool) -> str | None:
        words = self.choices(
            SPAM_WORDS if is_spam else NON_SPAM_WORDS, k=self.randrange(7)
        )
        return self.one_of(
            "".join(word + self.choice(SEPARATORS) for word in words),
            " ".join(words),
            "?!",
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 10)
        return self.sample(rows, len(rows))

    def updates(self) -> list[dict]:
        """Generate two valid batches, one that only conflicts with an accepted batch, and two with every error type."""
        ids_by_batch = {
            1: [f"N{n}" for n in range(10)],
            2: [
                self.one_of(f"T{self.randrange(30):03}", f"N{self.randrange(30)}")
                for _ in range(50)
            ],
            3: [f"N{n}" for n in range(9, 15)],
            4: [f"N{n}" for n in range(14, 20)],
            5: [None, *[f"T{self.randrange(40):03}" for _ in range(30)]],
        }
        update_ids = iter(self.sample(range(1000), 1000))
        rows = [
            {
                "update_id": next(update_ids),
                "batch_no": batch_no,
                "delivered_at": self.instant(),
                **self.transfer(transaction_id),
            }
            for batch_no, transaction_ids in ids_by_batch.items()
            for transaction_id in transaction_ids
        ]
        rows += [
            row for row in rows if row["batch_no"] in (2, 5) and self.random() < 0.2
        ]
        return self.sample(rows, len(rows))


def tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseDataGenerator(seed)
    labels = [
        generator.one_of("spam", "spam", "ham", "ham", "ham", "Spam", "spam ")
        for _ in range(180)
    ]
    allowed_values = {
        "users.kyc_level": ["standard", "STANDARD", "enhanced"],
        "login_events.login_success": ["0", "1"],
        "transfers.status": ["completed", "failed"],
        "transfers.no_such_column": ["x"],
    }
    return {
        "users": [generator.user(user_id) for user_id in (*USER_IDS, "idle")],
        "recipients": [
            generator.recipient(recipient_id)
            for recipient_id in (*RECIPIENT_IDS, "unpaid")
        ],
        "transfers": [generator.transfer(f"T{n:03}") for n in range(500)],
        "login_events": generator.with_copies([generator.login() for _ in range(400)]),
        "transfer_updates": generator.updates(),
        "fraud_labels": [
            {
                "transaction_id": generator.one_of(f"T{generator.randrange(520):03}"),
                "is_fraud": generator.one_of(generator.random() < 0.02),
                "labelled_at": generator.one_of(generator.instant()),
            }
            for _ in range(250)
        ],
        "allowed_values": [
            {"column_name": name, "allowed_value": value}
            for name, values in allowed_values.items()
            for value in values
        ],
        "sms_messages": [
            {"message_id": n - 5, "v1": label, "v2": generator.text(label == "spam")}
            for n, label in enumerate(labels)
        ],
        "sms_inbox": generator.with_copies(
            [
                {
                    "message_id": n,
                    "received_at": generator.one_of(generator.instant()),
                    "body": generator.text(n % 3 == 0),
                }
                for n in range(60)
            ]
        ),
    }
