"""Language identification by cross-parsing against suffix automata.

For each language a suffix automaton holds every substring of some labelled text.  A text is cut
greedily into the longest phrases that occur in that material.  The closer the languages, the longer
the phrases, so the language that needs the fewest phrases, normalised by its material's size, wins.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewire.llm.sampling import labelled_texts

#: Labelled texts per language, and characters of them that an automaton is built from.
TEXTS_PER_LANGUAGE, CHARACTERS = 200, 16_000
#: Characters that are taken from one place of a longer text, at least.
PIECE = 80
#: Multiples of the golden ratio, without their whole part, are spread evenly from 0 to 1.
GOLDEN = 0.6180339887498949
#: Texts are parsed in blocks of this many characters, all blocks side by side.
BLOCK = 256
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages in one table; ``letters`` are all letters of their material.

    A state is a place in the table.  If ``owners[state + letter]`` is the state, the phrase goes on to
    ``targets[state + letter]``; if not, a new one begins at ``starts[language, letter]``.
    """

    languages: list[str]
    letters: str
    owners: np.ndarray
    targets: np.ndarray
    starts: np.ndarray
    roots: np.ndarray
    weights: np.ndarray


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton whose paths from state 0 spell the substrings of ``codes``."""
    moves, links, lengths, last = [{}], [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        lengths.append(lengths[last] + 1)
        links.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = links[at]
        if at >= 0:
            target = moves[at][code]
            if lengths[target] > lengths[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                lengths.append(lengths[at] + 1)
                links.append(links[target])
                links[target] = copy
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = links[at]
                target = copy
            links[state] = target
        last = state
    return moves


def place_states(moves: list[dict[int, int]]) -> list[int]:
    """A different place for every state, so that no two transitions have the same place plus letter.

    States with many transitions come first, and the others fill the gaps.  So the table grows with the
    number of transitions, not with that of letters.
    """
    places, taken, cells, low, size = [0] * len(moves), set(), set(), 0, 0
    for state in sorted(range(len(moves)), key=lambda state: -len(moves[state])):
        if len(moves[state]) < 2 <= size:
            low = 0
        size, place = len(moves[state]), low
        while place in taken or not cells.isdisjoint([place + code for code in moves[state]]):
            place += 1
        places[state] = place
        taken.add(place)
        cells.update([place + code for code in moves[state]])
        low += (place - low) // 4  # where hardly anything fits, the search begins later
    return places


def _codes(text: str, of_letter: np.ndarray) -> np.ndarray:
    """0 for anything but letters (once per gap it is enough), else the letter's number."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    return of_letter[points]


@lru_cache(maxsize=1)
def _numbers(letters: str) -> np.ndarray:
    """Letter numbers by code point: 1 and up for known letters, the last number for any other letter."""
    table = np.fromiter((chr(point).isalpha() for point in range(sys.maxunicode + 1)), np.int32) * (len(letters) + 1)
    table[[ord(letter) for letter in letters]] = range(1, len(letters) + 1)
    return table


def spread_pieces(texts: list[str], characters: int) -> str:
    """About ``characters`` characters from all parts of all texts, or the whole texts if they have no more.

    An opening that a text shares with another one counts once.  Every text gives an equal share, so that
    one long text doesn't fill the material; what short texts leave goes to the longer ones.
    """
    ordered = sorted(set(texts))
    rest = [text[len(commonprefix([before, text])) :] for before, text in zip(["", *ordered], ordered)]
    pieces, room = [], characters
    for number, text in enumerate(sorted(rest, key=len)):
        share = room // (len(rest) - number)
        if len(text) > share:
            # The places move on from text to text, so that together they cover beginnings, middles and ends.
            count = max(1, share // PIECE)
            size, section = share // count, len(text) / count
            begins = [int((at + number * GOLDEN % 1) * section) for at in range(count)]
            text = "\n".join(text[min(begin, len(text) - size) :][:size] for begin in begins)
        pieces.append(text)
        room -= len(text)
    return "\n".join(pieces)


def fit_languages(texts: list[tuple[str, str]], characters: int = CHARACTERS) -> LanguageModel:
    """Build one automaton per language from (text, language) pairs."""
    material: dict[str, list[str]] = {}
    for text, language in texts:
        material.setdefault(language, []).append(text)
    joined = {language: spread_pieces(own, characters).lower() for language, own in sorted(material.items())}
    letters = "".join(sorted(letter for letter in set().union(*joined.values()) if letter.isalpha()))
    of_letter, size = _numbers(letters), len(letters) + 2
    owners, targets, roots, first = [], [], [], 0
    starts = np.zeros((len(joined), size), np.int64)
    for text, start in zip(joined.values(), starts):
        moves = suffix_automaton(_codes(text, of_letter).tolist())
        places = np.array(place_states(moves))
        own, codes, following = np.array([(state, code, to) for state, row in enumerate(moves) for code, to in row.items()], np.int64).reshape(-1, 3).T
        owner, target = np.full((2, int(places.max()) + size), -1)
        owner[places[own] + codes], target[places[own] + codes] = first + places[own], first + places[following]
        start[:] = first + places[0]
        start[list(moves[0])] = first + places[list(moves[0].values())]
        owners.append(owner)
        targets.append(target)
        roots.append(first + places[0])
        first += len(owner)
    owners, targets = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (owners, targets))
    weights = np.array([np.log2(2 + len(text)) for text in joined.values()])
    return LanguageModel(list(joined), letters, owners, targets, starts, np.array(roots, np.int64), weights)


def count_phrases(codes: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases in every row of ``codes`` (one block each, padded with -1) for every language."""
    states = np.repeat(model.roots[:, None], len(codes), axis=1)
    phrases = np.zeros(states.shape, np.int32)
    for column in codes.T:
        live = int(np.searchsorted(-column, 1))  # blocks are ordered, the longest first
        if not live:
            break
        at, now = states[:, :live] + column[:live], states[:, :live]
        new = model.owners.take(at) != now
        phrases[:, :live] += new
        states[:, :live] = np.where(new, model.starts.take(column[:live], axis=1), model.targets.take(at))
    return phrases + 1


def parse_texts(texts: list[str | None], model: LanguageModel, of_letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised phrase counts, one row for each text and one column for each language; and which texts have a letter."""
    owners, blocks, lettered = [], [], np.zeros(len(texts), bool)
    for at, text in enumerate(texts):
        codes = _codes(text or "", of_letter)
        lettered[at] = bool(codes.any())
        if lettered[at]:
            blocks += np.split(codes, range(BLOCK, len(codes), BLOCK))
            owners += [at] * (len(blocks) - len(owners))
    costs = np.zeros((len(texts), len(model.languages)))
    if blocks and model.languages:
        order = sorted(range(len(blocks)), key=lambda k: -len(blocks[k]))
        table = np.full((len(blocks), BLOCK), -1, np.int32)
        for row, k in enumerate(order):
            table[row, : len(blocks[k])] = blocks[k]
        phrases = count_phrases(table, model) * model.weights[:, None]
        for column, own in enumerate(phrases):
            costs[:, column] = np.bincount(np.array(owners)[order], own, len(texts))
    return costs, lettered


def train_languages(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on up to ``per_language`` documents of every non-null ``lang``."""
    return fit_languages(labelled_texts(docs, docs.select("doc_id", "lang"), "lang", per_language))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from all of its ``text``.

    ``score`` compares the phrases of the two best languages: 0.5 is a tie, 1 is certain.  A text that is
    null or has no letter, and any text if the model knows no language, gets ``und`` and score 0.  Ties go
    to the language that sorts first.  Columns already named so are replaced; all else stays.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        of_letter = _numbers(model.letters)
        names = np.array([*model.languages, UNDETERMINED], object)
        for texts in batches:
            found, scores = [], []
            for at in range(0, len(texts), 1024):
                costs, known = parse_texts(texts.iloc[at : at + 1024].tolist(), model, of_letter)
                known &= bool(model.languages)
                ranked = np.sort(np.pad(costs, ((0, 0), (0, 2)), constant_values=np.inf), axis=1)
                best = costs.argmin(1) if model.languages else np.zeros(len(costs), int)
                found.append(names[np.where(known, best, len(names) - 1)])
                with np.errstate(invalid="ignore"):
                    scores.append(np.where(known, 1 - ranked[:, 0] / (ranked[:, 0] + ranked[:, 1]), 0))
            yield pd.DataFrame({"lang_pred": np.concatenate(found), "score": np.concatenate(scores)})

    found = identify(F.col("text"))
    return docs.withColumn("lang_pred", found).withColumns({"score": F.col("lang_pred.score"), "lang_pred": F.col("lang_pred.lang_pred")})
