from matchcast.cli import main

main()
