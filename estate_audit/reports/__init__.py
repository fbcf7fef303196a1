"""The five audit reports and the usage rollup from databases to clusters."""
