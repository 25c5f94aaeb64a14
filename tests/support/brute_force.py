"""Textbook reference implementations in plain Python, run one document or sequence at a time."""

import itertools
import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np

from tests.support.compare import read_rows

TIE_TOLERANCE = 1e-9


def safe_log(probability):
    return math.log(probability) if probability > 0 else -math.inf


def argmax_lowest_key(scores):
    """Return the highest-scoring key, breaking ties within TIE_TOLERANCE by lowest key."""
    max_score = max(scores.values())
    return min(
        key for key, score in scores.items() if score >= max_score - TIE_TOLERANCE
    )


def tokenize_text(text):
    tokens = []
    for raw_token in re.split("[ \t\n\v\f\r]", text or ""):
        alnum_indices = [
            i for i, c in enumerate(raw_token) if unicodedata.category(c)[0] in "LN"
        ]
        if len(alnum_indices) >= 2:
            tokens.append(raw_token[alnum_indices[0] : alnum_indices[-1] + 1])
    return tokens


def make_term_extractor(data_dir):
    """Return a function that extracts terms using the lemmas and stop words in `data_dir`."""
    lemmas = {row["form"]: row["lemma"] for row in read_rows(data_dir, "lemmas")}
    stop_words = {row["word"].lower() for row in read_rows(data_dir, "stop_words")} | {
        ""
    }

    def extract_terms(text):
        words = (
            "".join(filter(str.isalpha, lemmas.get(t, t))) for t in tokenize_text(text)
        )
        return [word for word in words if word.lower() not in stop_words]

    return extract_terms


def corpus(data_dir):
    """Return the papers with non-null `full_text`, each with its extracted `terms`."""
    extract_terms = make_term_extractor(data_dir)
    papers = [
        row for row in read_rows(data_dir, "papers") if row["full_text"] is not None
    ]
    return [{**paper, "terms": extract_terms(paper["full_text"])} for paper in papers]


def tfidf_matrix(term_lists, vocab_size=50_000):
    """Return the vocabulary and the dense document-term TF-IDF matrix."""
    term_counts = Counter(itertools.chain.from_iterable(term_lists))
    vocabulary = sorted(term_counts, key=lambda term: (-term_counts[term], term))[
        :vocab_size
    ]
    term_index = {term: index for index, term in enumerate(vocabulary)}
    counts = np.zeros((len(term_lists), len(vocabulary)))
    for row, terms in zip(counts, term_lists):
        np.add.at(row, [term_index[term] for term in terms if term in term_index], 1)
    return vocabulary, counts * np.log(
        (len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)
    )


def digamma(x):
    """Compute digamma by recurrence up to a large argument, where two series terms suffice."""
    shifted = x + 1000
    return (
        np.log(shifted)
        - 0.5 / shifted
        - 1 / (12 * shifted**2)
        - (1 / np.add.outer(x, range(1000))).sum(-1)
    )


def infer_dirichlet_params(terms, model, prior=0.1):
    """Infer a document's Dirichlet parameters; `model` maps a term to its IDF and weights."""
    tfidf = {t: n * model[t]["idf"] for t, n in Counter(terms).items() if t in model}
    if not any(tfidf.values()):
        return None
    x = np.array(list(tfidf.values()))
    weights = np.array([model[t]["weights"] for t in tfidf])
    gamma = np.ones(weights.shape[1])
    for _ in range(50):
        phi = weights * np.exp(digamma(gamma))
        gamma = np.asarray(prior) + x @ (phi / phi.sum(axis=1, keepdims=True))
    return gamma


def inferred_corpus(data_dir):
    """Return the corpus with each paper's `mixture` and `topic` (or None) under the saved model."""
    model = {row["term"]: row for row in read_rows(data_dir, "topic_model")}
    papers = corpus(data_dir)
    for paper in papers:
        gamma = infer_dirichlet_params(paper["terms"], model)
        paper["mixture"] = None if gamma is None else (gamma / gamma.sum()).tolist()
        paper["topic"] = paper["mixture"] and argmax_lowest_key(
            dict(enumerate(paper["mixture"], 1))
        )
    return papers


class Tagger:
    """A hidden Markov model with its probabilities stored in dictionaries."""

    def __init__(self, start, transitions, emissions, floor=0.0):
        self.states = sorted(start)
        self.start = start
        self.moves = transitions
        self.emits = emissions
        self.floor = floor
        self._into = {
            b: {a: self._ln(transitions, (a, b)) for a in self.states}
            for b in self.states
        }

    @classmethod
    def read(cls, data_dir, floor=0.0):
        start = {
            row["state"]: row["start_prob"] for row in read_rows(data_dir, "hmm_states")
        }
        transitions, emissions = (
            {(a, b): prob for a, b, prob in map(dict.values, read_rows(data_dir, name))}
            for name in ("hmm_transitions", "hmm_emissions")
        )
        return cls(start, transitions, emissions, floor)

    def _ln(self, probs, key):
        return safe_log(max(probs.get(key, 0.0), self.floor))

    def path_score(self, path, symbols):
        transition_score = sum(self._into[b][a] for a, b in itertools.pairwise(path))
        emission_score = sum(self._ln(self.emits, pair) for pair in zip(path, symbols))
        return self._ln(self.start, path[0]) + transition_score + emission_score

    def search(self, symbols):
        """Return the most likely path and its score using exhaustive search."""
        paths = itertools.product(self.states, repeat=len(symbols))
        scores = {path[::-1]: self.path_score(path, symbols) for path in paths}
        best = argmax_lowest_key(scores)
        return (list(best[::-1]) if scores[best] > -math.inf else None), scores[best]

    def trellis(self, symbols, combine=max):
        """Return the score and backpointer of each state at each time step."""
        scores = [{state: self.path_score([state], symbols) for state in self.states}]
        backpointers = [dict.fromkeys(self.states, 0)]
        for symbol in symbols[1:]:
            step_scores = dict.fromkeys(self.states, -math.inf)
            step_backpointers = dict.fromkeys(self.states, 0)
            for state in self.states:
                if (
                    emission_score := self._ln(self.emits, (state, symbol))
                ) > -math.inf:
                    candidates = {
                        a: scores[-1][a] + transition_score
                        for a, transition_score in self._into[state].items()
                    }
                    step_scores[state] = (
                        float(combine(list(candidates.values()))) + emission_score
                    )
                    step_backpointers[state] = (
                        argmax_lowest_key(candidates)
                        if step_scores[state] > -math.inf
                        else 0
                    )
            scores.append(step_scores)
            backpointers.append(step_backpointers)
        return scores, backpointers

    def decode(self, symbols):
        """Return the Viterbi path and its score by following backpointers."""
        scores, backpointers = self.trellis(symbols)
        path = [argmax_lowest_key(scores[-1])]
        score = scores[-1][path[0]]
        if score == -math.inf:
            return None, score
        for step_backpointers in backpointers[:0:-1]:
            path.append(step_backpointers[path[-1]])
        return path[::-1], score


def read_sequences(data_dir):
    """Return each sequence's observations, deduplicated and sorted by time step."""
    steps = defaultdict(dict)
    for row in read_rows(data_dir, "observations"):
        steps[row["seq_id"]][row["t"]] = row
    return {seq_id: [rows[t] for t in sorted(rows)] for seq_id, rows in steps.items()}


def symbols_of(steps):
    return [step["symbol"] for step in steps]
