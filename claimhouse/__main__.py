from claimhouse.cli import main

main()
