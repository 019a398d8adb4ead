"""Seed word lists for toxicity scoring. Training adds further terms learned from the labels."""

# Common English insults.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "dickhead",
    "dimwit",
    "disgusting",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "jerk",
    "loser",
    "lowlife",
    "moron",
    "nitwit",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "vermin",
    "worthless",
)

# Context cues indicating that a nearby term is reported speech, negated, or directed at someone.
REPORTING_WORDS = (
    "called",
    "calling",
    "claimed",
    "insult",
    "meaning",
    "means",
    "phrase",
    "quote",
    "quoted",
    "reported",
    "said",
    "saying",
    "says",
    "shouted",
    "slur",
    "term",
    "word",
    "words",
    "writes",
    "wrote",
)
NEGATING_WORDS = (
    "aren't",
    "isn't",
    "never",
    "no",
    "nobody",
    "not",
    "wasn't",
    "weren't",
)
SECOND_PERSON_WORDS = (
    "u",
    "ur",
    "you",
    "you're",
    "your",
    "yours",
    "yourself",
    "yourselves",
)

# Digits and symbols mapped to the lookalike letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}

QUOTATION_MARKS = '"«»“”„'
