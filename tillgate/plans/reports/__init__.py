"""The published reports: own revenue, tenant commission and the weekly scorecard."""
