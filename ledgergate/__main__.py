from ledgergate.cli import main

main()
