"""Synthetic labelled training data for the tagger, for use when no annotated corpus is available.

All words, names and numbers are randomly generated. Each text mentions a few entities with
supporting evidence, repeats them without it, and mixes in non-PII hard negatives.
"""

import random
import string
from collections.abc import Iterator

from sheafline.llm.personal_data.graphs import CUES
from sheafline.llm.personal_data.patterns import Span, is_card_number

# Number format templates; each 0 is a placeholder for any digit.
_LOCAL_PHONES = ("(000) 000-0000", "000-000-0000", "000.000.0000")
_CUED_NUMBERS = {
    "phone": ("000-0000", "0000 000000", "00 00 00 00 00", "000 000 000", "0000000000"),
    "national_id": ("000-00-0000", "000000000", "00000000"),
}
_SMALL_NUMBERS = ("0", "00", "000", "0000", "0.00", "00.0")
_NON_PII_NUMBERS = (
    *_SMALL_NUMBERS * 2,
    *(
        "0000-00-00",
        "00.00.0000",
        "0.00.0",
        "0000-0000",
        "000 000",
        "000-0-00-000000-0",
    ),
    *("0" * length for length in (5, 6, 7, 8, 9, 10, 11, 12, 20, 22)),
)

# A phrase is a list of (text, kind) parts, where kind is None for non-PII text.
Phrase = list[tuple[str, str | None]]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Generate texts with labelled spans for all names and phone, card and national ID numbers."""
    generator = _ExampleGenerator(seed)
    return (generator.example() for _ in range(count))


class _ExampleGenerator(random.Random):
    def example(self) -> tuple[str, list[Span]]:
        vocabulary = [self._word() for _ in range(30)]
        factories = [
            self._person,
            self._person,
            self._phone,
            self._card,
            self._cued_number,
        ]
        phrases = [
            phrase for factory in self.sample(factories, 2) for phrase in factory()
        ]
        phrases += self._look_alikes(vocabulary)
        self.shuffle(phrases)
        text, spans = "", []
        for phrase in phrases:
            filler = " ".join(self.choices(vocabulary, k=self.randint(3, 8)))
            first_word = self.choice([self._word(), self.choice(vocabulary)]).title()
            text += f" {filler}" + self.choice([" ", " ", ". ", f". {first_word} "])
            for part, kind in phrase:
                if kind:
                    spans.append(Span(kind, len(text), len(text) + len(part)))
                text += part
        return text, spans

    def _person(self) -> list[Phrase]:
        first = self._word().title()
        last = self._word().title()
        name = self.choice([last, f"{first} {last}", f"{first} {last}"])
        if " " in name and self.random() < 0.3:
            cued_mention = [
                (name, "name"),
                (f" <{first}.{last}@example.org>".lower(), None),
            ]
        else:
            title = self.choice(CUES["title"]) + self.choice(["", "."])
            cue = self.choice([title, self.choice(CUES["naming"])])
            cued_mention = [(f"{cue} ", None), (name, "name")]
        variants = [name, *name.split(), last.upper(), f"{last}s"]
        return [
            cued_mention,
            *(
                [(variant, "name")]
                for variant in self.choices(variants, k=self.randint(0, 4))
            ),
        ]

    def _phone(self) -> list[Phrase]:
        area, exchange, line = self._number("000 000 0000").split()
        prefix = f"+{self.randint(1, 99)} " + self.choice([area, f"({area})"])
        full_mention = [(f"{prefix} {exchange}-{line}", "phone")]
        variants = [f"{exchange}-{line}", f"{exchange} {line}", area + exchange + line]
        local = self._number(self.choice(_LOCAL_PHONES))
        return [
            full_mention,
            *([(variant, "phone")] for variant in [local, *self.sample(variants, 2)]),
        ]

    def _card(self) -> list[Phrase]:
        number = self._card_number()
        other_number = self._card_number()
        grouped = self.choice(" -").join(number[i : i + 4] for i in range(0, 16, 4))
        return [
            [(self.choice([number, grouped]), "card")],
            [(self.choice(["ending in ", "**** ", ""]), None), (number[-4:], "card")],
            [
                (other_number, "card"),
                (" " + self._number("0" * self.randint(5, 12)), None),
            ],
        ]

    def _cued_number(self) -> list[Phrase]:
        kind = self.choice(list(_CUED_NUMBERS))
        mention = self._number(self.choice(_CUED_NUMBERS[kind])), kind
        cue = self.choice(CUES[kind]) + self.choice([" ", ": ", " no. "])
        return [[(cue, None), mention], *[[mention]] * self.randint(0, 2)]

    def _look_alikes(self, vocabulary: list[str]) -> list[Phrase]:
        place_name = " ".join(self._word().title() for _ in range(self.randint(1, 4)))
        cue = self.choice(CUES[self.choice(["phone", "card", "national_id"])])
        groups = ["0" * self.randint(1, 5) for _ in range(self.randint(2, 6))]
        grouped_template = self.choice(" -.").join(groups)
        parts = [place_name] * self.randint(1, 2) + self.choices(_NON_PII_NUMBERS, k=3)
        # A number in short phone format is not PII unless something links it to a phone number.
        parts.append(self.choice(["000-0000", "000 0000"]))
        parts.append(
            self.choice([grouped_template, f"{cue} {self.choice(_SMALL_NUMBERS)}"])
        )
        if self.random() < 0.3:
            word = self.choice(vocabulary)
            parts += [
                f"{self.choice(CUES['naming'])} {word.title()}",
                word,
                word.title(),
            ]
        return [[(self._number(part), None)] for part in parts]

    def _word(self) -> str:
        return "".join(self.choices(string.ascii_lowercase, k=self.randint(4, 8)))

    def _number(self, template: str) -> str:
        return "".join(
            self.choice(string.digits) if char == "0" else char for char in template
        )

    def _card_number(self) -> str:
        prefix = self._number("0" * 15)
        return next(
            prefix + digit for digit in string.digits if is_card_number(prefix + digit)
        )
