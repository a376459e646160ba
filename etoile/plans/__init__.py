"""Jobs over the star: loads, reports, quality audits."""
