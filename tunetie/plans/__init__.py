"""Record linkage pipelines and their reports, implemented as DataFrame transformations."""
