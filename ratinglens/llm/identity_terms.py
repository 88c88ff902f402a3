"""Neutral identity terms, and counterfactual sentences generated by swapping them."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Each line is a group of terms that can be swapped without changing a sentence's toxicity.
IDENTITY_TERMS = tuple(tuple(line.split()) for line in """
    muslim christian jewish hindu buddhist sikh catholic protestant atheist
    muslims christians jews hindus buddhists sikhs catholics protestants atheists
    islam christianity judaism hinduism buddhism atheism
    gay lesbian bisexual straight heterosexual homosexual queer transgender trans nonbinary
    gays lesbians bisexuals heterosexuals homosexuals
    woman man girl boy
    women men girls boys
    female male
    black white asian latino latina hispanic arab african european indigenous
    blacks whites asians latinos hispanics arabs africans europeans
    american mexican chinese indian nigerian russian turkish pakistani japanese
    americans mexicans indians nigerians russians turks pakistanis
    immigrant refugee migrant foreigner citizen
    immigrants refugees migrants foreigners citizens
    blind deaf disabled autistic elderly young
    muslime christen juden buddhisten atheisten
    schwul lesbisch bisexuell heterosexuell
    frauen männer mädchen jungen
    ausländer flüchtlinge migranten türken araber deutsche
    musulmans chrétiens juifs bouddhistes athées
    homosexuel lesbienne bisexuel hétérosexuel transgenre
    femmes hommes filles garçons
    noirs blancs arabes asiatiques immigrés réfugiés
    musulmanes cristianos judíos budistas ateos
    lesbianas homosexuales bisexuales heterosexuales
    mujeres hombres niñas niños
    gitanos árabes asiáticos africanos inmigrantes refugiados
    """.strip().splitlines())

WORD = re.compile(r"\w+")

_SENTENCE = re.compile(r"[^.!?\n]+")


class IdentityTermSwapper:
    """Replaces each identity term with another from the same group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self.others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lower-cased ``(sentence, counterfactual)`` pair for each sentence containing an identity term.

        The replacement depends only on the sentence, so it is deterministic across task retries.
        """
        for sentence in _SENTENCE.findall(text.lower()):
            if not self.others.keys().isdisjoint(WORD.findall(sentence)):
                yield sentence, self._swapped(sentence, zlib.crc32(sentence.encode()))

    def _swapped(self, sentence: str, seed: int) -> str:
        def replace_term(match: re.Match) -> str:
            choices = self.others.get(match[0]) or [match[0]]
            return choices[seed % len(choices)]

        return WORD.sub(replace_term, sentence)
