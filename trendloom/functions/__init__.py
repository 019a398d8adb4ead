"""Column expressions: times, text, scores and vectors. None of them shuffles or runs a job."""
