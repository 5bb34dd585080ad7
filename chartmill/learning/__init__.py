"""Machine learning models that validate and refine the rule-based measures."""
