"""Synthetic sentences with labelled PII and hard negatives, for training when no labelled data is available.

The model sees only token shapes and a few cue words, never the actual names or numbers, so random values are enough.
"""

import re
import string
from random import Random

from tallyhouse.llm.pii.patterns import Span, passes_luhn
from tallyhouse.llm.pii.segments import CUE_WORDS, LINK_WORDS, MONTHS
from tallyhouse.llm.pii.semi_crf import Example

# Angle brackets enclose the entity, # is a digit, and braces hold alternatives or the name of a generator or cue.
_TEMPLATES = {
    "email": (
        "<{word}{|.|_}{word}{|##} {at|AT} {word} {dot|DOT} {word}>",
        "<{word} at {word} dot {word} dot {word}>",
        "<{word}{|.|_}{word}{ [at] |[at]| (at) |(at)| @ }{word}{ [dot] |[dot]| (dot) |(dot)|.}{word}>",
        "<{word}{|.|_|-|+}{word}{|##|.##}@{word}{|#}{|.}{word}.{word}>",
    ),
    "ip": (
        "<{octet}.{octet}.{octet}.{octet}>{||:####}",
        "<{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}>",
        "<{quad}:{quad}::{quad}:{quad}>",
    ),
    "card": ("<{card}>", "<{card}>", "<{card}> {##/##|###}"),
    "phone": (
        "{|phone: |call }<{(###) |(###)|###-}###-####>",
        "{|tel. }<{###.###.####|#-###-###-####}>",
        "{phone}{:|| at} <{### ### ####|##########|###-####|0#### ######|0# ## ## ## ##}>",
        "<+{#|##} {(###) ###-####|### ### ####|## #### ####|###-###-####}>",
    ),
    "person": (
        "{Title}{.|} <{Name}{| Name| Name}>",
        "{Naming}{:|,|| is} <{Name} {|||X. }{Name}>",
        "{naming}{:|| is} <{Name} {Name}>",
    ),
    "address": (
        "<{#|##|###|####} {Name}{|| Name} {Street}>",
        "<{#|##|###|####} {Name} {Street}, {Name}{, XX|} #####>",
    ),
    "birth_date": (
        "{birth}{:|| on| is} <{##/##/19##|#/##/19##|19##-##-##|##.##.19##}>",
        "{Birth}{:|| on} <{Month} {#|##}, 19##>",
        "{BIRTH}{:|} <{##/##/19##|19##-##-##}>",
        "{birth}{:|| on} <{#|##} {Month} 19##>",
    ),
    "national_id": (
        "{|SSN |ssn: }<###-##-####>",
        "{identity}{:|| is} <{#########|X########}>",
        "{IDENTITY}: <#########>",
    ),
    "bank_account": (
        "{|IBAN }<XX## {####|XXXX} #### #### ####{| ##| #### ###}>",
        "{|IBAN: }<XX##{####|XXXX}##############>",
    ),
    "secret": (
        "{|api_|access_}{secret}{=| = |: |:}<{code}>",
        '{|api_|auth_}{secret}{=| = |: }"<{code}>"',
        "{SECRET}{=| = }<{CODE}>",
        '{SECRET}{=| = }"<{CODE}>"',
        "{Secret}{:|| is} <{code}>",
        "{secret}{=| = |: }<{quad}-{quad}-{quad}>",
        "{secret}{=| = |: }<{word}#-{word}#-{quad}-{quad}>",
        "<AKIA{XXXXXXXXXXXXXXXX|XXX#XXXXX#XXXX#X}>",
    ),
    None: (
        "{#|##|###|####|#####|19##|20##|#######|#########|##########}",
        "{#.#|#.##|#.#.#|##.#.###|#,###|#,###,###|$##.##|##%|##:##|##:##:##|#/#|##-##|19##-20##|(19##)|[#]}",
        "{Name}{|,} {Name} {#|#.#|##|20##}",
        "{#|##|####} {Name} {Name} {Name} {Name} {Name}{| Name Name| Name Name Name Name Name Name Name Name}",
        "{XX|XX XX-XX|XXX} {#.#|####|####-#}",
        "{|on }{##/##/20##|20##-##-##|##.##.19##}",
        "{Month} {#|##}, 20##",
        "{## ## ##|### ### ###|# # # #|#### ####|###-###|XX-####-##|X##|X#X#|###.9##.#.8##}",
        "{serial}",
        "{serial}",
        "{word}{ |=|: }{code}",
        "{cue}",
        "{cue}{|:| is| on| at} {word}",
        "{Cue} {word}{,|.} {Name}",
        "{cue}. {Name} {word}",
        "{word} at {word}{| #| ##:##}",
        "@{word}",
        "{word} at {word} at {word}",
        "{word}. {X|Is|Was|On|At} {word}. {X|Is|Was|On|At} {word}",
        "{X X X|X X X X X X X X}",
        "{Name}, {Name}, {Name}, {Name}{|, Name, Name, Name, Name, Name}",
        "{Name}. {Name}. {Name}{|. Name. Name. Name. Name}",
    ),
}

_FIELD = re.compile(r"\{([^{}]*)\}")
_SYMBOL = re.compile("Name|[#X]")


class _TemplateFiller:
    """Fills templates with random content."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def _some(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(min_length, max_length))
        )

    def _long_number(self, is_card: bool) -> str:
        payload = self._some(
            string.digits, *self.random.choice([(15, 15), (15, 15), (12, 18)])
        )
        number = self.random.choice(
            [
                payload + digit
                for digit in string.digits
                if passes_luhn(payload + digit) == is_card
            ]
        )
        return self.random.choice(["", "", " ", "-"]).join(re.findall(".{1,4}", number))

    def _generate(self, name: str) -> str:
        match name:
            case "word" | "name":
                return self._some(string.ascii_lowercase, 2, 9)
            case "month":
                return self.random.choice(MONTHS)
            case "octet":
                return str(self.random.randrange(self.random.choice([10, 256, 256])))
            case "quad":
                return self._some("0123456789abcdef", 3, 4)
            case "card" | "serial":
                return self._long_number(name == "card")
            case "code":
                alphabet = self.random.choice(
                    ["0123456789abcdef", string.ascii_letters + string.digits]
                )
                return self._some(alphabet, 7, 40) + self._some(string.digits, 1, 1)
            case "cue":
                return self._generate(self.random.choice(list(CUE_WORDS)))
        return self.random.choice(CUE_WORDS[name])

    def _symbol(self, match: re.Match) -> str:
        if match[0] == "Name":
            return self._generate("name").title()
        return self.random.choice(
            string.digits if match[0] == "#" else string.ascii_uppercase
        )

    def fill(self, template: str) -> str:
        """Fill a template, matching the case of each generated word to its placeholder."""
        parts = []
        for i, part in enumerate(_FIELD.split(template)):
            if i % 2 == 0 or "|" in part:
                parts.append(
                    _SYMBOL.sub(self._symbol, self.random.choice(part.split("|")))
                )
            else:
                value = self._generate(part.lower())
                parts.append(
                    value.upper()
                    if part.isupper()
                    else value.title() if part.istitle() else value
                )
        return "".join(parts)

    def filler(self) -> str:
        """Generate a few filler words, sometimes uniformly formatted to mimic menus, headings and advertisements."""
        link_words = [word for words in LINK_WORDS.values() for word in words]
        templates, separator = ["{word}"] * 12 + [
            "{word}{,|.|!|*}",
            "{word}. {Name}",
            "{WORD}",
            "{WORD}{!!|,}",
            *link_words,
        ], " "
        if self.random.random() < 0.25:
            punct = self.random.choice(string.punctuation)
            templates = self.random.choice(
                [
                    templates,
                    templates,
                    ["{WORD}{|||,|.}"],
                    ["{Name}", "{word}", "{#|##|####}"],
                ]
            )
            separator = self.random.choice(
                [f" {punct} ", " | ", f"{punct * self.random.randint(1, 3)} "]
            )
        return "".join(
            self.fill(self.random.choice(templates)) + separator
            for _ in range(self.random.randint(0, 4))
        )

    def example(self) -> Example:
        """Generate an example with up to three entities or hard negatives among filler words."""
        text, spans = self.filler(), []
        kinds = self.random.choices(
            list(_TEMPLATES), map(len, _TEMPLATES.values()), k=self.random.randint(1, 3)
        )
        for kind in kinds:
            prefix, *entity_and_suffix = re.split(
                "[<>]", self.fill(self.random.choice(_TEMPLATES[kind]))
            )
            text += prefix
            if kind:
                spans.append(
                    Span(kind, len(text), len(text) + len(entity_and_suffix[0]))
                )
            separator = self.random.choice(
                [" "] * 6
                + [", ", ". ", "\n", "; ", f"{self.random.choice('!#$%&*') * 2} "]
            )
            text += (
                "".join(entity_and_suffix)
                + separator
                + (self.fill("{Name} ") if separator in (". ", "\n") else "")
                + self.filler()
            )
        return text, spans


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate ``count`` labelled sentences. The output is deterministic for a given seed."""
    generator = _TemplateFiller(seed)
    return [generator.example() for _ in range(count)]
