from hearthlog.cli import main

main()
