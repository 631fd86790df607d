from tasador.cli import main

main()
