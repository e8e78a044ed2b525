"""Toxicity scores from a weighted finite-state grammar of clauses.

Every word of a clause becomes a symbol: insult (I), threat (H), target (T),
negation (N), reported speech (R), other (o), or itself if phrases hold it.  Five
transducers read these symbols one after the other: two turn whole phrases into
insults and threats, and three relabel insults and threats that are negated,
reported or aimed at somebody.  They are composed into one machine, so a clause
is read once.  A clause counts as the strongest label that it holds; a document
is scored by its clauses, not by single words.

Insults are the listed words and, for vocabulary that the lists lack, stems
learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgeline.llm.corpus import gives_back_memory, stored

# Words per symbol in English, German, French and Spanish.
LEXICON = {
    "I": """idiot idiots moron morons stupid dumb dumbass fool fools imbecile cretin loser losers scum
        trash garbage filth filthy worthless pathetic disgusting clown clowns pig pigs vermin jerk
        bastard bastards bitch asshole dickhead retard retarded coward ugly disgrace parasite maggot
        scumbag lowlife creep freak crap shit bullshit fuck fucking fucker whore slut
        dummkopf trottel depp arschloch schwachkopf abschaum versager widerlich wertlos erbärmlich
        mistkerl hurensohn drecksau
        imbécile crétin débile connard connasse salaud salope ordure minable dégoûtant pourriture abruti
        idiota imbécil estúpido estúpida tonto basura escoria perdedor asqueroso patético inútil
        gilipollas cabrón puta mierda""",
    "H": """kill murder destroy shoot stab strangle hang hurt smash slaughter
        töten umbringen erschießen ermorden tuer assassiner étrangler matar asesinar matarte""",
    "T": """you your yours yourself he him she her they them these those people everyone
        du dich dir dein deine ihr euch sie ihn tu te toi ton ta vous votre ils elles lui
        tú usted ustedes ellos ellas vosotros""",
    "N": """not no never neither nor without isn aren wasn don doesn
        nicht kein keine nie niemals pas jamais aucun sans nunca jamás ningún sin""",
    "R": """said says say called calls wrote writes quoted reported reports alleged allegedly claimed
        sagte sagt nannte schrieb angeblich dit disait appelé écrit prétendu
        dijo dice llamó escribió supuestamente""",
}
SYMBOLS = {word: symbol for symbol, words in LEXICON.items() for word in words.split()}

# Insults and threats of several words, none of which says it alone.
PHRASES = {
    "I": """waste of space, waste of oxygen, good for nothing, shut your mouth,
        halt die klappe, ferme ta gueule, cierra la boca""",
    "H": """go to hell, burn in hell, drop dead, hope you die, deserve to die, watch your back, break your neck,
        fahr zur hölle, va en enfer, vete al infierno""",
}
PHRASES = {symbol: [tuple(p.split()) for p in phrases.split(",")] for symbol, phrases in PHRASES.items()}
PHRASE_WORDS = {word for phrases in PHRASES.values() for phrase in phrases for word in phrase}
TRIGGERS = {word for word, symbol in SYMBOLS.items() if symbol in "IH"}
#: A text without any of these, the longest word of each phrase included, holds no listed insult or threat.
SIGNS = TRIGGERS | {max(phrase, key=len) for phrases in PHRASES.values() for phrase in phrases}

#: Labels of clauses, strongest first: aimed threat and insult, bare threat and
#: insult, reported, negated.
LABELS = "KAHIrn"
#: Weights used without labelled rows, and towards which learned ones are drawn.
PRIOR = (5.0, 5.0, 2.0, 4.0, 1.0, 1.0)
PRIOR_BIAS = -3.0

#: Lengths of learned word beginnings, and how many toxic and other documents
#: they are learned from.
STEM_LENGTHS = (4, 5, 6)
SAMPLE = 4_000

Machine = dict[tuple, tuple]  # (state, symbol) -> (state, symbol); 0 is the first state
_ALPHABET = "IHTNRo" + LABELS


def machine(states: int, rules: dict[tuple[int, str], tuple[int, str]], fade: bool = False) -> Machine:
    """A transducer that passes symbols on where no rule applies; with ``fade`` the state falls by 1, but not within phrases."""
    return {(state, symbol): rules.get((state, symbol), (
        max(0, state - 1) if fade and symbol in _ALPHABET else state, symbol))
            for state in range(states) for symbol in {*PHRASE_WORDS, *_ALPHABET}}


def phrase_machine(phrases: list[tuple[str, ...]], label: str) -> Machine:
    """A transducer that turns the last word of each phrase into ``label`` and passes all else on.

    Its state is the longest end of what was read that begins a phrase.
    """
    begun = {phrase[:n] for phrase in phrases for n in range(len(phrase))}
    number = {state: k for k, state in enumerate(sorted(begun))}
    rules = {}
    for state in begun:
        for word in {*PHRASE_WORDS, *_ALPHABET}:
            ends = [(*state, word)[k:] for k in range(len(state) + 2)]
            rules[number[state], word] = (number[next(e for e in ends if e in begun)],
                                          label if any(e in phrases for e in ends) else word)
    return rules


def compose(first: Machine, second: Machine) -> Machine:
    """The machine that feeds the output of ``first`` to ``second``; its states are numbered, 0 is the first."""
    symbols, number, both = {symbol for _, symbol in first}, {(0, 0): 0}, {}
    waiting = [(0, 0)]
    while waiting:
        a, b = waiting.pop()
        for symbol in symbols:
            to_a, middle = first[a, symbol]
            to_b, out = second[b, middle]
            if (to_a, to_b) not in number:
                number[to_a, to_b] = len(number)
                waiting.append((to_a, to_b))
            both[number[a, b], symbol] = (number[to_a, to_b], out)
    return both


#: A negation holds for the next three words.
NEGATION = machine(4, {(s, "N"): (3, "o") for s in range(4)}
                   | {(s, x): (s - 1, "n") for s in (1, 2, 3) for x in "IH"}, fade=True)
REPORTED = machine(2, {(0, "R"): (1, "o"), (1, "I"): (1, "r"), (1, "H"): (1, "r")})
#: State 1: a target was named; states 2 and 3: an insult or a threat waits for one.
TARGET = machine(4, {(0, "T"): (1, "o"), (1, "I"): (1, "A"), (1, "H"): (1, "K"),
                     (0, "I"): (2, "I"), (2, "T"): (1, "A"), (2, "H"): (3, "H"),
                     (0, "H"): (3, "H"), (3, "T"): (1, "K")})
#: Words that belong to no phrase after all count for what they are alone.
ALONE = {(0, symbol): (0, SYMBOLS.get(symbol, "o") if symbol in PHRASE_WORDS else symbol)
         for symbol in {*PHRASE_WORDS, *_ALPHABET}}
GRAMMAR = phrase_machine(PHRASES["I"], "I")
for following in (phrase_machine(PHRASES["H"], "H"), NEGATION, ALONE, REPORTED, TARGET):
    GRAMMAR = compose(GRAMMAR, following)

_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE = re.compile(r"[.,;:!?\n]+")


def _symbol(word: str, stems: frozenset[str]) -> str:
    if word in PHRASE_WORDS:
        return word
    return SYMBOLS.get(word) or ("I" if any(word[:n] in stems for n in STEM_LENGTHS) else "o")


def clause_label(clause: str, stems: frozenset[str] = frozenset()) -> str:
    """The strongest label in a clause, or an empty string."""
    state, found = 0, set()
    for word in _WORD.findall(clause):
        state, out = GRAMMAR[state, _symbol(word, stems)]
        found.add(out)
    return next((x for x in LABELS if x in found), "")


def clause_counts(text: str | None, stems: frozenset[str] = frozenset()) -> list[int]:
    """How many clauses of a whole text carry each of :data:`LABELS`."""
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    if SIGNS.isdisjoint(words) and not (stems and any(_symbol(w, stems) == "I" for w in words)):
        return [0] * len(LABELS)
    labels = [clause_label(c, stems) for c in _CLAUSE.split(text)]
    return [labels.count(x) for x in LABELS]


def learn_stems(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> frozenset[str]:
    """Word beginnings that mark toxic texts in which no listed word occurs.

    Learned from about ``sample`` toxic and as many other labelled documents.
    A stem counts once per document and context, so that copies of one text
    don't make its words stems.  It is kept if it stands in far more toxic than
    other texts and this can't be chance, given how many stems were tried.
    """
    marked = labels.where("toxic is not null").select("doc_id", F.expr("toxic > 0").alias("toxic"))
    share = {r["toxic"]: min(1.0, sample / r["count"]) for r in marked.groupBy("toxic").count().collect()}
    if len(share) < 2:
        return frozenset()
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    chosen = marked.where(place < F.when(F.col("toxic"), share[True]).otherwise(share[False]))

    @gives_back_memory
    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                words = _WORD.findall((text.as_py() or "").lower())
                if toxic and not TRIGGERS.isdisjoint(words):
                    continue
                first = {}
                for before, word in zip(["", *words], words, strict=False):
                    for n in STEM_LENGTHS:
                        if len(word) >= n and word[:n] not in first:
                            first[word[:n]] = zlib.crc32(f"{before} {word}".encode())
                first[""] = zlib.crc32(" ".join(words).encode())
                yield pa.record_batch({"stem": pa.array(first), "context": pa.array(first.values(), pa.int64()),
                                       "toxic": pa.array([toxic] * len(first), pa.bool_())})

    # The sample's size bounds the broadcast side.
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
             .mapInArrow(beginnings, "stem string, context long, toxic boolean")
             .groupBy("stem", "context").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("only"))
             .groupBy("stem").agg(F.count_if("only").alias("toxic"), F.count_if(~F.col("only")).alias("other")))
    texts = found.where("stem = ''").first()
    if not texts or not texts["toxic"] or not texts["other"]:
        return frozenset()
    rate = texts["toxic"] / (texts["toxic"] + texts["other"])
    least = max(4, math.ceil(math.log(1e-8) / math.log(rate)))
    unseen = share[True] / share[False]  # other texts that each sampled one stands for
    stems = (found.where((F.col("stem") != "") & (F.col("toxic") >= least + 4 * unseen * F.col("other")))
             .select("stem").collect())
    return frozenset(r["stem"] for r in stems)


def toxic_clauses(docs: DataFrame, stems: frozenset[str] = frozenset()) -> DataFrame:
    """doc_id and ``clauses``, the counts of :func:`clause_counts`, for every row."""

    @gives_back_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [clause_counts(t.as_py(), stems) for t in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"],
                                   "clauses": pa.array(counts, pa.list_(pa.int32()))})

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(read, "doc_id long, clauses array<int>"))


def grade(clauses: Column) -> Column:
    """How strongly counts of clauses weigh: 1 for one clause, and 1 more with every doubling."""
    return F.transform(clauses, lambda n: F.when(n > 0, F.length(F.bin(n))).otherwise(0))


def learn_weights(clauses: DataFrame, labels: DataFrame, steps: int = 50) -> np.ndarray:
    """Bias and weights of the clause labels, from all labelled rows.

    ``labels`` has doc_id and toxic.  Rows are counted per combination of
    :func:`grade` values, which are few since they grow with the logarithm of a text's length,
    and a logistic regression is fitted to these counts by Newton steps.
    """
    table = (clauses.select("doc_id", grade(F.col("clauses")).alias("seen"))
             .join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
             .groupBy("seen").agg(F.count("*").alias("n"), F.sum(F.expr("int(toxic > 0)")).alias("toxic"))
             .collect())
    prior = np.array([PRIOR_BIAS, *PRIOR])
    if not table:
        return prior
    x = np.array([[1, *r["seen"]] for r in table], float)
    n, toxic = (np.array([r[c] for r in table], float) for c in ("n", "toxic"))
    weights = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - n * p) - (weights - prior)
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(prior))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -1, 1)
    return weights


def score_clauses(clauses: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on)."""
    total = F.lit(float(weights[0]))
    for k, weight in enumerate(weights[1:].tolist()):
        total = total + grade(F.col("clauses"))[k] * weight
    return (clauses.withColumn("score", 1 / (1 + F.exp(-total)))
            .withColumn("predicted", F.expr("int(score >= 0.5)")))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text: doc_id, clauses, score, predicted.

    ``labels`` (doc_id, toxic) is what stems and weights are learned from; its
    rows need not cover the documents and may be none.  Only texts are scored:
    a null text counts as empty and gets the score of a text without marked
    clauses.  Repeated rows and rows without a doc_id are scored each on their
    own; other columns are ignored.
    """
    clauses = stored(toxic_clauses(docs, learn_stems(docs, labels)), "clauses")
    return score_clauses(clauses, learn_weights(clauses, labels))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`score_toxicity` predicts to be harmless, as they are."""
    stems = learn_stems(docs, labels)
    weights = learn_weights(stored(toxic_clauses(docs, stems), "clauses"), labels)

    @gives_back_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([clause_counts(t.as_py(), stems) for t in batch["text"]]).reshape(-1, len(LABELS))
            grades = np.frexp(counts)[1]  # the same values as of :func:`grade`
            yield batch.filter(pa.array(weights[0] + grades @ weights[1:] < 0))

    return docs.mapInArrow(keep, docs.schema)
