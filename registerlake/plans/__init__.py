"""The jobs as DataFrame plans: raw, silver, marts, classification, diagnostics, reports, quality, publishing and loading."""
