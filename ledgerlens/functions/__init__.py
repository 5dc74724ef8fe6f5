"""Column builders shared by every job: text, arithmetic, dates, rules."""
