"""Jobs that run operators against warehouse tables, as single steps or an end-to-end pipeline."""
