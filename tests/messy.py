"""Generate small tables dense with edge cases. All personal data and malformed text are synthetic.

Values are drawn from short lists to produce duplicate keys, ties, boundary timestamps and skew:
one club, one client and one product each account for about a third of the rows.
"""

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from random import Random

from tests.rows import at, club, tenant_rule

_CLUBS = ["A", "A", "A", "B", "B", "a b/ü=%", "A "]
_CLIENTS = ["walk-in"] * 9 + [f"c{n}" for n in range(14)] + ["", "ｚ", "\U0001f600"]
_PRODUCTS = ["ticket"] * 6 + [f"p{n}" for n in range(11)] + ["P1"]
_SURNAMES = [
    "Семёнов",
    " СЕМЕНОВ",
    "Семенова",
    "Семенко",
    "Ли",
    "Лю",
    "",
    'Длинная, "двойная"\r\nфамилия-составная',
]
_PHONES = [
    "70001112233",
    "+7 (000) 111-22-33",
    "70002223344",
    "70000000000",
    "123",
    "",
    None,
]
_EMAILS = [
    "a@mail.example",
    " A@Mail.Example ",
    "b@mail.example",
    "none",
    "",
    None,
    None,
    None,
]
_BIRTHDAYS = [
    "29.02.1980",
    "29.02.1980 0:00:00",
    "01.08.2007",
    "1.8.2007",
    "30.02.1991",
    "01.01.2026",
    "",
    None,
]
_TICKETS = [
    "2 часа",
    "ПОЛНЫЙ ДЕНЬ",
    "Абонемент",
    "абонемент «Полный день»",
    "Полный\xa0день",
    None,
]
_DIVISIONS = [
    "Бар",
    "Бар ",
    "Кафе",
    "Массаж",
    "Кухня Один",
    "Один и Два",
    "ПЕПТИДЫ Два",
    "Бани\nи пар",
    "unknown",
    "",
    None,
]
_AMOUNTS = [100, 100, 250.5, 0.01, 0, -100, 99999999.99, None]

# Dates around the weekly report start, New Year, a DST transition, a year after the start and now.
_DAYS = [
    "2024-07-31",
    "2024-08-01",
    "2024-10-29",
    "2024-12-31",
    "2025-01-01",
    "2025-02-28",
    "2025-03-01",
    "2025-03-09",
    "2025-07-31",
    "2025-08-01",
    "2025-09-07",
]
_MINUTES_OF_DAY = [0, 135, 600, 615, 630, 660, 720, 1410, 1425]
_FEED_DAYS = [
    "2025-05-31",
    "2025-09-05",
    "2025-09-08",
    "2025-09-11",
    "2025-09-13",
    "2025-09-14",
    "2025-09-14",
    "2025-09-15",
]
_INVALID_TIMESTAMPS = [
    "31.06.2025 10:00:00",
    "01.06.2025 24:00:00",
    "1.6.25 1:2:3",
    "01.06.2025 10:00:00 ",
    "2025-06-01T10:00:00",
    "01.06.2025",
    "",
    None,
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    return {
        "clubs": [
            club("A"),
            club("B", time_close="22:00", region="South", club_name='Спорт "B", юг'),
            club("a b/ü=%", region="", time_open=""),
            club("new", dt_open="2025-09-11"),
            club("unopened", dt_open="2025-10-01"),
        ],
        "tenant_rules": [
            tenant_rule(1, "Один", "Кафе", 20),
            tenant_rule(2, "Два$", "Массаж", 30),
            tenant_rule(3, "(unclosed", "Лавка", 5),
            tenant_rule(4, "^Кухня|Пептиды", "Кафе", 12.25),
            tenant_rule(5, "Бар", "Игротека", 7),
            tenant_rule(1, "Один", "Лавка", 10, "B"),
            tenant_rule(2, "Два", "Лавка", 10, "B"),
            tenant_rule(1, "", "Всё", 0, "A "),
        ],
        "api_replies": [generator.reply(number) for number in range(220)],
        "raw_visits": generator.with_repeats(generator.raw_visit, 500),
        "visit_patches": [generator.patch(number) for number in range(120)],
        "total_visits": generator.with_repeats(generator.visit, 600),
        "total_clients": generator.with_repeats(generator.client, 70),
        "bills": generator.with_repeats(generator.bill, 400),
        "bill_lines": generator.with_repeats(generator.line, 700),
        "payments": generator.with_repeats(generator.payment, 400),
        "products": generator.with_repeats(generator.product, 60),
        "refunds": generator.with_repeats(generator.refund, 150),
    }


class _MessyDataGenerator(Random):
    def with_repeats(self, make_row: Callable[[], dict], count: int) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5) if rows else rows

    def rarely(self, default, *alternatives):
        """Return a random alternative about 10% of the time, otherwise ``default``."""
        return self.choice(alternatives) if self.random() < 0.1 else default

    def some_id(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.rarely(self.randrange(cardinality), 0)}"

    def moment(self, days: list[str] = _DAYS) -> datetime:
        jitter = timedelta(microseconds=self.rarely(0, 1, -1, 1_000_000, 59_000_000))
        return (
            at(self.choice(days))
            + timedelta(minutes=self.choice(_MINUTES_OF_DAY))
            + jitter
        )

    def visit_text(self, ts: datetime) -> str | None:
        unpadded = f"{ts.day}.{ts.month}.{ts.year} {ts.hour}:{ts.minute}:{ts.second}"
        return self.rarely(
            f"{ts:%d.%m.%Y %H:%M:%S}", unpadded, unpadded, *_INVALID_TIMESTAMPS
        )

    def till_text(self) -> str | None:
        ts = self.moment(_FEED_DAYS).replace(microsecond=0)
        iso_variants = [ts.isoformat(), ts.isoformat(" "), f"{ts.isoformat()}+07:00"]
        return self.rarely(
            self.choice(iso_variants),
            "2025-02-30T10:00:00",
            f"{ts.isoformat()}.5",
            "2025-09-01",
            "",
            None,
        )

    def card(self) -> dict:
        return {
            "surname": self.choice(_SURNAMES),
            "name": self.rarely("Пётр", "петр ", "Иван", ""),
            "email": self.rarely("", *_EMAILS),
            "sex": self.rarely(self.choice("МЖ"), "", None),
            "phone": self.rarely(f"7000{self.randrange(150):07d}", *_PHONES),
        }

    def raw_visit(self) -> dict:
        entry_ts = self.moment(_FEED_DAYS)
        profile = self.card()
        return profile | {
            "visit_id": self.rarely(self.some_id("v", 400), None),
            "club_id": self.rarely(self.choice(_CLUBS), None),
            "client_id": self.rarely(self.choice(_CLIENTS), None, "stranger"),
            "surname": self.rarely(profile["surname"], "ТЕСТов", "Contest", None),
            "name": self.rarely(profile["name"], "Пётр", None),
            "patronymic": self.rarely("Ильич", "", None),
            "birthday": self.choice(_BIRTHDAYS),
            "visit_date": self.choice(
                [f"{entry_ts:%d.%m.%Y}", self.visit_text(entry_ts)]
            ),
            "date_of_arrival": self.visit_text(entry_ts),
            "date_of_departure": self.visit_text(
                entry_ts + timedelta(seconds=self.choice([-90, 3659, 8099, 8100, 9000]))
            ),
            "duration_min": self.rarely(
                self.choice([60, 1000, 0.5, None]), 0, -5, 1000.5
            ),
            "nomenklature_name": self.choice(_TICKETS),
            "nomenklature_id": self.rarely("t", None),
        }

    def patch(self, number: int) -> dict:
        arrival = self.visit_text(self.moment(_FEED_DAYS)) or "never"
        return {
            "seq": number,
            "club_id": self.choice(_CLUBS),
            "visit_id": self.some_id("v", 400),
            "date_of_arrival": arrival,
        }

    def visit(self) -> dict:
        entry_ts = self.moment()
        minutes = self.rarely(
            self.choice([1, 15, 30, 45, 60, 120]), -90, -15, -10, 0, 1000, 3000
        )
        return {
            "visit_id": self.rarely(self.some_id("v", 1500), None),
            "id_club": self.choice(_CLUBS),
            "id_client": self.rarely(
                self.choice(_CLIENTS), None, self.some_id("once", 40)
            ),
            "dt_entry": entry_ts,
            "dt_exit": entry_ts + timedelta(minutes=minutes),
            "duration": minutes,
            "nomenklature_name": self.choice(_TICKETS),
            "nomenklature_id": self.rarely("t", None),
        }

    def client(self) -> dict:
        return self.card() | {
            "client_id": self.rarely(self.choice(_CLIENTS), self.some_id("once", 40)),
            "middle_name": self.rarely("Ильич", None),
            "dt_birth": self.choice(_BIRTHDAYS),
            "first_contact": self.choice(_DAYS),
        }

    def sale(self) -> dict:
        """Generate a sale key and a timestamp usually close to those of the sale's other rows."""
        number = self.rarely(self.randrange(70), 0)
        ts = self.rarely(self.moment([_DAYS[number % len(_DAYS)]]), None, self.moment())
        return {"club_id": self.choice(_CLUBS), "sale_id": f"s{number}", "dt": ts}

    def bill(self) -> dict:
        return self.sale() | {
            "client_id": self.rarely(
                self.choice(_CLIENTS), None, self.some_id("once", 40)
            ),
            "total_discount": self.rarely(0, 5, None),
            "total_payment_amount": self.choice(_AMOUNTS),
        }

    def line(self) -> dict:
        return self.sale() | {
            "product_id": self.rarely(self.choice(_PRODUCTS), None, "unlisted"),
            "count": self.rarely(1, 0.125, None),
            "discount": self.rarely(0, 5, None),
            "price": 100,
            "total_piece": self.choice(_AMOUNTS),
            "line_no": self.randrange(3),
        }

    def payment(self) -> dict:
        sale = self.sale()
        return sale | {
            "payment_id": self.choice(["x", "y", None]),
            "dt_payment": sale["dt"]
            and sale["dt"] + timedelta(minutes=self.choice([0, 0, 30])),
            "payment_amount": self.choice(_AMOUNTS),
            "type_payment": self.choice(
                ["card", "CARD", " cash ", "\tcash", "БОНУС", " ", None]
            ),
        }

    def sighting(self) -> dict:
        return {
            "product_id": self.choice(_PRODUCTS),
            "division": self.choice(_DIVISIONS),
            "agent_name": self.rarely("Агент", "", None),
            "agent_inn": self.rarely("007", "", None),
            "title": self.rarely("Чай", ' "Чай",\nзелёный', "42", None),
        }

    def product(self) -> dict:
        return self.sighting() | {
            "last_seen": self.rarely(self.moment(), None, at(_DAYS[0]), at(_DAYS[0]))
        }

    def refund(self) -> dict:
        row = self.bill() | self.line()
        return row | {
            "refund_id": self.some_id("r", 60),
            "sale_id": self.rarely(row["sale_id"], None, "unsold"),
            "dt_refund": self.rarely(self.moment(), None),
        }

    def document(self) -> dict:
        def make_amount():
            return self.rarely(self.choice(_AMOUNTS), "1,5", "12.5", True, 1e30)

        def make_line_item():
            product_fields = self.sighting() | self.rarely(
                {}, {"unit": "шт"}, {"product_id": "brand-new"}, {"product_id": None}
            )
            return self.rarely(
                {
                    "product": self.rarely(product_fields, None),
                    "count": 1.5,
                    "price": make_amount(),
                    "total": make_amount(),
                },
                None,
                {},
            )

        def make_payment():
            return {
                "payment_id": self.choice(["x", 7]),
                "datetime": self.till_text(),
                "payment_amount": make_amount(),
                "type": " Card",
            }

        return {
            "sale_id": self.rarely(self.some_id("s", 200), None),
            "refund_id": self.rarely(self.some_id("r", 150), None),
            "club_id": self.choice([*_CLUBS, None]),
            "client_id": self.rarely(self.choice(_CLIENTS), None),
            "datetime": self.till_text(),
            "total_amount": make_amount(),
            "products": self.rarely(
                [make_line_item() for _ in range(self.randrange(4))], None
            ),
            "payments": self.rarely(
                [make_payment() for _ in range(self.randrange(3))], None
            ),
        }

    def feed_visit(self) -> dict:
        return self.raw_visit() | self.rarely(
            {}, {"phone": 70001112233}, {"duration_min": "long"}, {"locker": [1]}
        )

    def reply(self, number: int) -> dict:
        feed = self.rarely(
            self.choice(["visits", "visits", "sales", "sales", "refunds"]),
            "Sales",
            "sales",
        )
        records = self.with_repeats(
            self.feed_visit if feed == "visits" else self.document, self.randrange(8)
        )
        key = "Parameters" if feed == "visits" else "data"
        body = json.dumps(
            {key: records + self.rarely([], [None], [5])}, ensure_ascii=number % 2 == 0
        )
        malformed_bodies = [
            body[:-1],
            body[: len(body) // 2],
            f"{body} oops",
            body.replace(": ", ": x", 9),
            f'{{"{key}": {{}}}}',
            "[]",
            "",
            None,
        ]
        requested_day = self.choice(_FEED_DAYS)
        return {
            "reply_id": number,
            "feed": feed,
            "club_id": self.rarely(self.choice(_CLUBS), "new", "new", "unopened"),
            "day": requested_day,
            "status": self.rarely(200, 500, 204),
            "body": self.rarely(body, *malformed_bodies),
            "fetched_at": at(requested_day) + timedelta(hours=self.randrange(100)),
        }
