"""The screening jobs and reports: each public function is one job over the delivered tables."""
