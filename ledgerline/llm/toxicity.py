"""Toxicity: a weighted grammar over clauses, made of small finite-state transducers.

A first transducer turns a clause into symbols, one a word: insult, violent verb, person, speaker,
intent, negation, report. The others rewrite these symbols one after the other, so that each sees what
those before it found: negation and reported speech weaken what they cover, an intent to harm a
person becomes a threat, and an insult in a clause about a person is aimed at them. What remains is
weighed. The words that insult are learned from labelled documents as word beginnings, so that
inflected forms count too and no language needs a list of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import keep, read_documents, read_labels

THRESHOLD = 0.7
STEM_LENGTHS = (4, 5, 6, 7, 8)  # shorter words count whole
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")

# Words of the grammar's symbols, in English, German, French and Spanish.
WORDS = {
    "Y": "you him them dich euch ihn te toi vous usted ustedes",  # a person whom something is done to
    "K": "your yours they he she du dein ihr tu tú tus",  # a person spoken to or about
    "S": "i we ich wir je nous yo",  # who speaks
    "F": "will ll shall gonna going werde werden wirst wird vais allons va",  # intent
    "P": "voy vamos",  # the speaker's intent in one word
    "B": "be werden être",  # with a verb: what is done to someone
    "N": "not no never nobody isn aren won nicht kein keine nie ne pas jamais nunca jamás",
    "R": "said says called calls wrote quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SYMBOLS = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
# Beginnings of violent verbs (V), which an ending of up to three letters may follow.
VIOLENT = "kill shoot stab strangl murder destroy hurt töte getötet umbring umgebracht umzubringen erschieß tuer tuez mata dispar".split()
VIOLENT_HEADS = {stem[: STEM_LENGTHS[0]] for stem in VIOLENT}

# The transducers, in the order in which they are applied. Each rewrites the last symbol that it matches.
TRANSDUCERS = tuple(
    (re.compile(pattern), dict(zip(old, new, strict=True)))
    for pattern, old, new in (
        (r"N.?[IVM]", "IVM", "ivm"),  # "not an idiot"
        (r"S.?F.{0,3}V(?=.{0,2}Y)", "V", "T"),  # "I will kill you"
        (r"(?:S.?F|P).{0,2}Y.{0,2}V", "V", "T"),  # "ich werde dich töten", "je vais te tuer"
        (r"YP.?V", "V", "T"),  # "te voy a matar"
        (r"Y.?M|M(?=.?Y)", "M", "T"),  # "te mataré"
        (r"[YK].?F.?B.?V|KFV(?=B?$)", "V", "T"),  # "you will be killed", "du wirst getötet"
        (r"Y.?SFV$", "V", "T"),  # "you, I will kill"
        (r"R.*?[IT]", "IT", "qt"),  # "he said idiot"
        (r"[YK].*?I|I(?=.*[YK])", "I", "A"),  # "you idiot"
    )
)
INSULTS = {"A": 1.0, "I": 0.9, "q": 0.75, "i": 0.4}  # by what remains of an insult, times its own weight
THREATS = {"T": 0.78, "t": 0.5}


@dataclass
class Grammar:
    """The transducers with the learned ``insults``: word beginnings and their weights, 0 to 1."""

    insults: dict[str, float]
    heads: set[str] = field(init=False)

    def __post_init__(self) -> None:
        self.heads = {stem[: STEM_LENGTHS[0]] for stem in self.insults} | VIOLENT_HEADS

    def insult(self, word: str) -> float:
        return max((self.insults.get(word[:n], 0.0) for n in STEM_LENGTHS), default=0.0)

    def symbol(self, word: str) -> str:
        if word in SYMBOLS:
            return SYMBOLS[word]
        if word[: STEM_LENGTHS[0]] not in self.heads:
            return "w"
        if self.insult(word):
            return "I"
        if any(word.startswith(stem) and len(word) <= len(stem) + 3 for stem in VIOLENT):
            return "M" if word.endswith(("ré", "remos")) else "V"  # "mataré": I will kill
        return "w"

    def clause(self, words: list[str]) -> float:
        """Probability that one clause is toxic."""
        symbols = "".join(map(self.symbol, words))
        if not {"I", "V", "M"}.intersection(symbols):
            return 0.0
        for pattern, output in TRANSDUCERS:
            while found := pattern.search(symbols):
                last = found.end() - 1
                symbols = symbols[:last] + output[symbols[last]] + symbols[last + 1 :]
        calm = 1.0
        for word, symbol in zip(words, symbols, strict=True):
            if symbol in INSULTS:
                calm *= 1 - INSULTS[symbol] * self.insult(word)
            elif symbol in THREATS:
                calm *= 1 - THREATS[symbol]
        return 1 - calm

    def score(self, text: str) -> float:
        """Probability that at least one clause of the text is toxic."""
        tokens = TOKEN.findall(text.lower())
        if self.heads.isdisjoint({token[: STEM_LENGTHS[0]] for token in tokens}):
            return 0.0
        calm, clause = 1.0, []
        for token in [*tokens, "\n"]:
            if token[0].isalpha():
                clause.append(token)
            elif clause:
                calm *= 1 - self.clause(clause)
                clause = []
        return 1 - calm


def labelled_sample(labels: DataFrame, max_rows: int) -> DataFrame:
    """Columns doc_id and toxic of about ``max_rows`` labelled documents at most: of more, a share by
    the hash of their ids, so no task gathers them. Null labels and ids are left out; repeated ids
    count once, as toxic if any row says so."""
    found = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_rows / max(found.count(), max_rows)
    return found.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 200_000, evidence: float = 12.0) -> Grammar:
    """Learn insults from the labelled rows of ``docs``: word beginnings that toxic documents have
    and others don't.

    About ``max_rows`` labelled documents count at most (see ``labelled_sample``); these few ids and labels are
    broadcast, so that texts stay where they are. A beginning must be so much more frequent in toxic
    documents that chance would hardly explain it (``evidence``: log-likelihood ratio), with at most
    one clean document to four, each of which lowers its weight. It must also stand before many
    different words, which what copies of one toxic document have in common does not. Of beginnings
    that contain each other a longer one stays only if it weighs more. Null texts are left out.
    """
    chosen = F.broadcast(labelled_sample(labels, max_rows))
    labelled = docs.filter("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}"), F.lit(0)))
    counts = (
        labelled.select("toxic", F.explode(F.array_append(F.array_distinct(_stems(words)), F.lit(""))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
        .filter("stem = '' or (toxic > 1 and clean <= 0.25 * toxic)")
    )
    # what passes is mostly in toxic documents, of which a sample has a bounded number
    counts = keep(counts)
    total = counts.filter("stem = ''").first()
    if total is None or not total.toxic:
        return Grammar({})
    share, own = total.toxic / (total.toxic + total.clean), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    clean = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - own) / max(1 - share, 1e-9))).otherwise(0.0)
    marked = counts.filter((F.col("stem") != "") & (F.col("toxic") * F.log(own / share) + clean >= evidence))
    pairs = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}(?=\P{L}+(\p{L}+))"), F.lit(0))
    following = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}(?=\P{L}+(\p{L}+))"), F.lit(1))
    contexts = (
        labelled.filter("toxic = 1")
        .select(F.explode(F.arrays_zip(pairs.alias("word"), following.alias("next"))).alias("pair"))
        .select(F.explode(F.array_distinct(_stems(F.array("pair.word")))).alias("stem"), "pair.next")
        .join(F.broadcast(marked.select("stem")), "stem")
        .distinct()
        .groupBy("stem")
        .agg(F.count("*").alias("contexts"))
    )
    varied = marked.join(contexts, "stem").filter("contexts >= greatest(4, 0.3 * toxic)")
    found = {row.stem: 1 - (3 * row.clean + 0.5) / row.toxic for row in varied.collect()}
    shorter = {s: max((found.get(s[:n], 0) for n in STEM_LENGTHS if n < len(s)), default=0) for s in found}
    return Grammar({s: weight for s, weight in found.items() if weight > shorter[s]})


def _stems(words: Column) -> Column:
    """All beginnings of all words, repeats of short words included."""
    return F.flatten(F.transform(words, lambda w: F.array(*[F.substring(w, 1, n) for n in STEM_LENGTHS])))


def score(docs: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).

    Null and empty texts score 0. Only the text counts, all of it; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(text.as_py() or "") for text in batch.column("text")], float)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(task, f"doc_id {doc_id}, score double, predicted int")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows predicted toxic, columns unchanged. Each row is judged by its own text,
    so others with the same id stay."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calm = [shared.value.score(text.as_py() or "") < threshold for text in batch.column("text")]
            yield batch.filter(pa.array(calm, pa.bool_()))

    return docs.mapInArrow(task, docs.schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; ``held_out``
    marks the documents that the grammar has not seen."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    grammar = fit(docs.filter(~held_out), read_labels(spark, folder))
    return score(docs, grammar).select("doc_id", held_out.alias("held_out"), "score", "predicted")
