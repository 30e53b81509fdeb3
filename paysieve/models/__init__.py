"""Machine learning scoring models that complement the static rules."""
