from policylake.cli import main

main()
