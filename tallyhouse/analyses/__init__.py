"""Business analyses computed from the marts and their underlying fact tables. Rates are fractions, not percentages."""
