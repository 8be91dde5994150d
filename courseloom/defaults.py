"""Default parameters for the standard reports."""

YEAR = 2023
SURNAME = "Vrelundić"
ACRONYM = "PD-I"
CREDITS = 5.0
