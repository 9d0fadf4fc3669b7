"""DataFrame-to-DataFrame operators: decode, children, state, versions, reports."""
