"""Synthetic training examples for the default PII tagger, used when the corpus has no annotations.

Synthetic PII is inserted between the words of corpus passages, both in formats that the regex
patterns match and in formats they miss, along with similar-looking non-PII numbers as hard
negatives. All values are randomly generated, not taken from real people.
"""

import random
import re
import string
from collections.abc import Sequence

from boxspark.llm.pii_patterns import passes_luhn
from boxspark.llm.span_tagger import Example, Span

# Template syntax: # is a digit, % a digit from 1 to 9, ^ an uppercase letter and ~ a hex digit.
# Named placeholders in braces are filled by ``_ExampleGenerator.part``. Square brackets mark the
# labelled span, which defaults to the whole template.
PII_TEMPLATES = {
    "email": (
        "{user}@{host}",
        "{user}@{host}",
        "{user}@{word}#.{host}",
        "{user}(at){host}",
        "{user} (at) {word} (dot) {domain}",
        "{user} {bracketed_at} {word} {bracketed_dot} {domain}",
    ),
    "ip": (*["{byte}.{byte}.{byte}.{byte}"] * 2, "2~~~:~~~:~~~~:~~::~~~:~~~~"),
    "card": ("{card}", "{card}", "{spaced_card}"),
    "phone": (
        "+% (%##) ###-####",
        "+%# %## ### ####",
        "+%# % ## ## ## ##",
        "+%##########",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
    ),
    "account": ("###-##-####", "^^## #### #### #### #### ##", "^^####################"),
    "secret": (
        '{key} = "[{hex}]"',
        '{key} = "[{hex}]"',
        "{key}=[{hex}]",
        "{key}: [{code}]",
        '{key} = "[{code}]"',
        "AKIA{capitals}",
        "ghp_{code}",
        "sk-{code}",
    ),
}
NON_PII_TEMPLATES = (
    *"% %# %## %### 19## 20## %.# %.## %.#.# %,### %#,###,### %#:## $%#.## v%.# %#th (%#)".split(),
    *"20##-0#-%# %#.0#.20## %/%#/20## 19##-19## @{word} https://{host}/{word}".split(),
    *(
        "Version %.#.",
        "version %.",
        "^^ ^^-^^ %.#.",
        "^^^",
        "{Word} {Word} {Word},",
        "{word} = %#",
    ),
    *(
        '"{word}"',
        "{word}: {word}",
        "{word} | {word} |",
        "{WORD}!! {WORD}!!",
        "{word}{marks}",
    ),
    *(
        "{word}{marks} {Word}.{marks}",
        "{word}" * 4,
        "{word}" * 9,
        "{drawn_out}",
        "{drawn_out}",
    ),
    *("{WORD}" * 3, "{WORD}" * 5 + "!!"),
)

_CHOICES = {
    "domain": "com org net edu de fr es io co.uk".split(),
    "key": "token secret password api_key key access_token".split(),
    "marks": [mark * count for mark in "#*$%&!?-=+" for count in (1, 3)],
    "bracketed_at": ["[at]"],
    "bracketed_dot": ["[dot]"],
}
_ALPHABETS = {"#": string.digits, "%": "123456789", "^": string.ascii_uppercase}
_ALPHABETS["~"] = "0123456789abcdef"
_PLACEHOLDER = re.compile(r"\{(\w+)\}|[#%^~]")
_FALLBACK_PASSAGE = (
    "the report was sent to all of them, and we will write again. Please call or reply"
)


def generate_examples(
    passages: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate ``count`` examples by inserting synthetic values into passage excerpts."""
    # Drop words containing a digit or "@", since they may be unlabelled PII.
    tokenized = [
        re.findall(r"(?<!\S)[^\s0-9@]{1,30}(?!\S)", passage) for passage in passages
    ]
    tokenized = [words for words in tokenized if len(words) >= 5] + [
        _FALLBACK_PASSAGE.split()
    ]
    generator = _ExampleGenerator(tokenized, random.Random(seed))
    return [generator.example() for _ in range(count)]


class _ExampleGenerator:
    def __init__(self, passages: list[list[str]], rng: random.Random):
        self.passages, self.chance = passages, rng

    def example(self) -> Example:
        words = self.chance.choice(self.passages)
        start = self.chance.randrange(max(len(words) - 40, 1))
        insert_prob = self.chance.choice([0, 0.1, 0.2])
        text = ""
        spans = []
        for word in words[start : start + 40]:
            if self.chance.random() < insert_prob:
                kind = self.chance.choice(list(PII_TEMPLATES))
                template = self.chance.choice(PII_TEMPLATES[kind])
                parts = re.split(
                    r"[\[\]]", template if "[" in template else f"[{template}]"
                )
                prefix, value, suffix = map(self.fill, parts)
                spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
                text += (
                    prefix
                    + value
                    + suffix
                    + self.chance.choice([" "] * 5 + [", ", ". ", "\n"])
                )
            elif self.chance.random() < insert_prob:
                text += self.fill(self.chance.choice(NON_PII_TEMPLATES)) + " "
            text += word + ("\n" if self.chance.random() < 0.03 else " ")
        return text.rstrip(), spans

    def fill(self, template: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return (
                self.part(match[1])
                if match[1]
                else self.chance.choice(_ALPHABETS[match[0]])
            )

        return _PLACEHOLDER.sub(expand_placeholder, template)

    def part(self, name: str) -> str:
        match name:
            case "word":
                word = self.chance.choice(self.chance.choice(self.passages))
                word = re.sub("[^a-z]", "", word.lower())
                use_corpus_word = len(word) > 1 and self.chance.random() < 0.7
                return (
                    word if use_corpus_word else self.run(string.ascii_lowercase, 3, 9)
                )
            case "Word":
                return self.part("word").capitalize()
            case "WORD":
                return self.part("word").upper()
            case "user":
                templates = [
                    "{word}",
                    "{word}.{word}",
                    "{word}##",
                    "{word}.%#",
                    "{word}_{word}",
                ]
                return self.fill(self.chance.choice(templates))
            case "host":
                return self.fill("{word}.{domain}")
            case "byte":
                return str(self.chance.randrange(256))
            case "card":
                prefix = self.fill("#" * 15)
                return next(
                    prefix + digit
                    for digit in string.digits
                    if passes_luhn(prefix + digit)
                )
            case "spaced_card":
                return self.chance.choice(" -").join(
                    re.findall("....", self.part("card"))
                )
            case "drawn_out":
                return self.run(
                    self.chance.choice(string.ascii_letters + "-=_."), 10, 70
                )
            case "hex":
                return self.run(_ALPHABETS["~"], 24, 44)
            case "code":
                return self.run(string.ascii_letters + string.digits, 16, 40)
            case "capitals":
                return self.run(string.ascii_uppercase + string.digits, 16, 16)
        return self.chance.choice(_CHOICES[name])

    def run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(
            self.chance.choices(alphabet, k=self.chance.randint(min_length, max_length))
        )
