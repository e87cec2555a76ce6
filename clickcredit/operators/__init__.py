"""DataFrame transformations: cleaning, sessions, attribution, reports and data profiles."""
