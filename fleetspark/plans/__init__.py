"""Jobs over a folder of loaded fleet tables: reports, loads, the incremental
daily refresh and the nightly build."""
